import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import bpe, queries
from shelfcast.llm.bpe_model import SLOW_PATH_PATTERN, BpeModel
from shelfcast.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, run_sql, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 2024: they'll say 'RE-ENTRY' isn't  done!!!'s",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "½ ² Ⅷ ﬁ Å ǆ ẞ \u0345 \u200b\ufeff \U0001e944\u0334 \U00011f00 \ua7cb \U0010ffff العربية हिन्दी",
    "walking talking walked talked " * 3,
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(tmp_path, entries):
    path = tmp_path / f"lexicon-{len(entries)}"
    path.write_bytes(
        compile_lexicon(sorted((word.encode(), ids) for word, ids in entries.items()))
    )
    return Lexicon(str(path))


def test_query_matches_tokenizers_library(spark, medium_tables):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", medium_tables)[1]:
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(queries.token_digests(spark, medium_tables), expected)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("lexicon_size", [0, 5, 1000])
def test_edge_case_texts_match_reference_for_any_lexicon_size(
    spark, folder, name, lexicon_size
):
    reference = Tokenizer.from_file(tokenizer_path(name))
    model = bpe.load_tokenizer(spark, tokenizer_path(name))
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in TEXTS * 2])
    )
    rows = bpe.decode(
        bpe.encode(docs, model, bpe.build_lexicon(docs, model, folder, lexicon_size)),
        model,
    ).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert row.decoded == (row.text or "") or not model.decodes_bytes


def test_fast_path_characters_match_reference_tokenization():
    reference = Tokenizer.from_file(tokenizer_path())
    model = BpeModel(Path(tokenizer_path()).read_text())
    fast_chars = SLOW_PATH_PATTERN.sub("", "".join(map(chr, range(0x10000))))
    rng = random.Random(0)
    for text in [
        " ".join(f"A{c}a!{c}!1{c}" for c in fast_chars),
        "".join(rng.choices(fast_chars[:2500], k=200_000)),
    ]:
        assert [
            token_id for word in model.words(text) for token_id in model.merge(word)
        ] == reference.encode(text).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_batch_merge_matches_per_word_merge(name):
    model = BpeModel(Path(tokenizer_path(name)).read_text())
    rng = random.Random(2)
    alphabets = ["a", "ab", "!.", "etaoinshr", "é漢😀\0"]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))
        for _ in range(10_000)
    ]
    for batch in (["<|endoftext|>", *words], ["a"], ["a" * 100], []):
        assert model.merge_all(pa.array(batch, pa.string())).to_pylist() == list(
            map(model.merge, batch)
        )


def test_lexicon_lookup_matches_only_stored_words(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("abé\0", k=rng.randint(1, 6))) for _ in range(3000)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(0, 4)) for word in words[::2]}
    assert stored(tmp_path, entries).look_up(pa.array(["", *words])).to_pylist() == [
        None,
        *map(entries.get, words),
    ]


def test_lexicon_shares_common_suffixes(tmp_path):
    stems = {"walk": 1, "talk": 2}
    suffixes = {"ed": 8, "ing": 9}
    lexicon = stored(
        tmp_path,
        {
            stem + suffix: [a, b]
            for stem, a in stems.items()
            for suffix, b in suffixes.items()
        },
    )
    assert len(lexicon.keys) == len("wt" + "alk" + "ed" + "ing") + 1


def test_decode_skips_invalid_token_ids(spark):
    ids_df = table(
        spark, "ids array<bigint>", [(None,), ([],), ([-1, 320, None, 10**12, 49407],)]
    )
    decoded_df = bpe.decode(ids_df, queries.load_word_tokenizer(spark)).select(
        "decoded"
    )
    assert_rows_equal(decoded_df, [("",), ("",), ("a</w> <|endoftext|>",)])


def test_encode_handles_empty_input_and_null_text(spark):
    model = queries.load_word_tokenizer(spark)
    assert bpe.encode(make_documents_df(spark, []), model).collect() == []
    assert_rows_equal(
        bpe.encode(make_documents_df(spark, [None]), model, with_decoded=True),
        [(0, None, [], "")],
    )


def test_rejects_unsupported_pre_tokenizer():
    definition = json.loads(Path(tokenizer_path()).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        BpeModel(json.dumps(definition))
