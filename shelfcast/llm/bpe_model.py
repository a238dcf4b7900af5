"""Pre-tokenization and byte-level BPE merges, as defined by a ``tokenizer.json`` file."""

import json
import re
import unicodedata
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.texts import as_lists, interleave

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256)
)

# Normalisation and pre-tokenization rules for lower-case word-level vocabularies.
LOWER_CASE_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": LOWER_CASE_WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek, Cyrillic, punctuation, kana, common Han and Hangul: all recent Unicode versions agree on these.
FAST_PATH_CHARACTERS = "\x00-\u052f\u1e00-\u206f\u3000-\u30ff\u4e00-\u9fd5\uac00-\ud7a3"
SLOW_PATH_PATTERN = re.compile(f"[^{FAST_PATH_CHARACTERS}]")

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

ID_LISTS = pa.list_(pa.int32())
# Max word length (bytes) and batch size for vectorised merging. Each byte can add an iteration for the whole batch.
MAX_SHORT_WORD_LENGTH = 48
WORD_BATCH_SIZE = 4096


def plain_text(spelled: str) -> str:
    """Decode a byte-level token string to text, replacing invalid UTF-8 with U+FFFD."""
    return (
        spelled.translate(CODE_POINT_TO_BYTE)
        .encode("latin-1", "replace")
        .decode(errors="replace")
    )


def _compile_fast_path_pattern() -> re.Pattern:
    """Compile ``LOWER_CASE_WORD`` with explicit character ranges, since ``re`` lacks Unicode property classes."""
    ranges = defaultdict(str)
    for category, group in groupby(
        map(chr, range(0x10000)), lambda char: unicodedata.category(char)[0]
    ):
        chars = list(group)
        ranges[category] += f"{chars[0]}-{chars[-1]}"
    letters, numbers, separators = (ranges[category] for category in "LNZ")
    others = rf"[^{letters}{numbers}{separators}\t-\r\x85]"
    return re.compile(f"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|{others}+|[{numbers}]")


def _get_component_steps(config: dict, component: str, steps_key: str) -> list[dict]:
    return (
        config[component].get(steps_key, [config[component]])
        if config.get(component)
        else []
    )


class BpeModel:
    """A byte-level BPE tokenizer built from a JSON config in the ``tokenizers`` library's format.

    Truncation, padding and the post-processor are not applied. The library is used only to normalise and
    pre-tokenize text that depends on its Unicode tables or on rules other than ``LOWER_CASE_STEPS``.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        steps = _get_component_steps(
            config, "normalizer", "normalizers"
        ) + _get_component_steps(config, "pre_tokenizer", "pretokenizers")
        decoders = [
            step["type"] for step in _get_component_steps(config, "decoder", "decoders")
        ]
        if (
            model["type"] != "BPE"
            or [step["type"] for step in steps[-1:]] != ["ByteLevel"]
            or decoders not in ([], ["ByteLevel"])
            or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        byte_to_code_point = {byte: code for code, byte in CODE_POINT_TO_BYTE.items()}
        self._inner_ids = [
            vocabulary[chr(byte_to_code_point.get(byte, byte))] for byte in range(256)
        ]
        self._final_ids = [
            vocabulary[chr(byte_to_code_point.get(byte, byte)) + suffix]
            for byte in range(256)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added_ids, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._word = _compile_fast_path_pattern() if steps == LOWER_CASE_STEPS else None
        preprocessing_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._text_rules = Tokenizer.from_str(json.dumps(preprocessing_config))

        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._added_ids).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self.decodes_bytes = bool(decoders)

        # Merges sorted by packed pair key. A trailing sentinel with the worst rank represents all other pairs.
        sorted_merges = sorted(
            (left << 32 | right, *merge)
            for (left, right), merge in self._merges.items()
        )
        columns = zip(
            *sorted_merges,
            (np.iinfo(np.int64).max, len(model["merges"]), 0),
            strict=True,
        )
        self._pairs, self._ranks, self._merged_ids = map(np.array, columns)

    def _split(self, text: str) -> list[str]:
        if self._word and not SLOW_PATH_PATTERN.search(text):
            # Lower-casing is per character, so a capital sigma must never take its word-final form.
            return self._word.findall(
                unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            )
        if normalizer := self._text_rules.normalizer:
            text = normalizer.normalize_str(text)
        return [
            plain_text(word)
            for word, _ in self._text_rules.pre_tokenizer.pre_tokenize_str(text)
        ]

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into normalised words. Added tokens, such as end-of-text, are never split."""
        words = []
        for i, part in enumerate(self._added.split(text)):
            words += [part] if i % 2 else self._split(part)
        return words

    def merge(self, word: str) -> list[int]:
        """Return a word's token IDs, merging the lowest-ranked pair first and breaking ties from left to right."""
        if word in self._added_ids:
            return [self._added_ids[word]]
        *inner_bytes, last_byte = word.encode()
        ids = [
            *map(self._inner_ids.__getitem__, inner_bytes),
            self._final_ids[last_byte],
            None,
        ]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, left = heappop(heap)
            right = next_pos[left]
            if get_merge((ids[left], ids[right])) is not merge:
                continue
            before, after = prev_pos[left], next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                merge[1],
                None,
                after,
                left,
            )
            if merge := get_merge((ids[before], ids[left])):
                heappush(heap, (merge, before))
            if merge := get_merge((ids[left], ids[after])):
                heappush(heap, (merge, left))
        return [token_id for token_id in ids if token_id is not None]

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for an array of words, equivalent to calling ``merge`` on each."""
        is_added = pc.is_in(
            words, pa.array(list(self._added_ids), words.type)
        ).to_numpy(zero_copy_only=False)
        use_scalar = is_added | (
            pc.binary_length(words).to_numpy() > MAX_SHORT_WORD_LENGTH
        )
        scalar_ids = pa.array(
            map(self.merge, words.filter(use_scalar).to_pylist()), ID_LISTS
        )
        short_words = words.filter(~use_scalar)
        batches = [
            self._merge_side_by_side(short_words[start : start + WORD_BATCH_SIZE])
            for start in range(0, len(short_words), WORD_BATCH_SIZE)
        ]
        return (
            interleave(use_scalar, scalar_ids, pa.concat_arrays(batches))
            if batches
            else scalar_ids
        )

    def _merge_entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        merge_indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[merge_indices] == pair_keys, merge_indices, -1)

    def _merge_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Run vectorised BPE on a flat array of words delimited by -1, merging each word's best pair per iteration."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        word_bytes = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        ends = np.cumsum(lengths)
        ids = np.take(self._inner_ids, word_bytes)
        ids[ends - 1] = np.take(self._final_ids, word_bytes[ends - 1])
        ids = np.insert(ids, ends, -1)
        merge_indices = self._merge_entries(ids, np.roll(ids, -1))
        while True:
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(
                self._ranks[merge_indices] << 32 | np.arange(len(ids)),
                starts + np.arange(len(words)),
            )
            can_merge = best >> 32 < self._ranks[-1]
            if not can_merge.any():
                return as_lists(ids[ids >= 0].astype(np.int32), starts)
            positions = best[can_merge] & 0xFFFFFFFF
            ids[positions] = self._merged_ids[merge_indices[positions]]
            ids = np.delete(ids, positions + 1)
            merge_indices = np.delete(merge_indices, positions + 1)
            lengths = lengths - can_merge
            positions -= np.arange(len(positions))
            changed = np.append(positions - 1, positions)
            merge_indices[changed] = self._merge_entries(ids[changed], ids[changed + 1])
