"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists n-grams of one to three characters, most frequent first. Text is lowercased, and separators
between words are collapsed to one space. A document is assigned the language whose profile has the smallest
out-of-place distance to its own.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfcast.functions.values import named
from shelfcast.llm.texts import chunk_slices, map_characters, map_texts, to_valid_text

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 1_000_000
# An n-gram's code points are bit-packed into a single long.
CODE_POINT_BITS = 21
SPACE = ord(" ")


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _ngram_counts(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of normalized code points and their counts. No n-gram spans two words."""
    in_word = code_points != SPACE
    code_points = code_points[in_word | np.append(True, in_word[:-1])]
    in_word = code_points != SPACE
    bigrams = code_points[:-1] << CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | code_points[2:]
    return np.unique(
        np.concatenate([code_points[in_word], bigrams, trigrams[in_word[1:-1]]]),
        return_counts=True,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"][chunk].to_pylist(),
                batch["text"][chunk].to_pylist(),
                strict=True,
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = _ngram_counts(
                    map_characters(
                        f" {' '.join(texts)} ", _normalize_character, np.int64
                    )
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )


def build_language_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the top ``size`` n-grams by frequency across each language's documents as ``lang``, ``ngram``, ``rank``.

    Ranks start at 0, with ties broken by ascending n-gram. Rows with a null language or no letters are
    ignored, and duplicate rows are counted each time they occur.
    """
    labelled = docs.select(
        named(language_column).cast("string").alias("lang"),
        to_valid_text(text_column).alias("text"),
    )
    counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        _count_by_language, "lang string, ngram long, count long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), "ngram")
    )
    top_ngrams = totals.withColumn("place", row_number).filter(col("place") <= size)
    return top_ngrams.select("lang", "ngram", (col("place") - 1).alias("rank"))


@dataclass(frozen=True)
class _ProfileIndex:
    """Lookup index over the entries of all language profiles, sorted by n-gram."""

    languages: list[str]
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    document_size: int
    penalty: int

    def nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _ngram_counts(code_points)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self.document_size]]
        match_starts = np.searchsorted(self.ngrams, doc_profile)
        match_counts = (
            np.searchsorted(self.ngrams, doc_profile, side="right") - match_starts
        )
        doc_ranks = np.repeat(np.arange(len(doc_profile)), match_counts)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (match_starts - np.cumsum(match_counts) + match_counts)[doc_ranks]
        )
        rank_distances = np.abs(self.ranks[entry_indices] - doc_ranks)
        # A missing n-gram costs the full penalty, so each match scores the penalty minus its rank distance.
        scores = np.bincount(
            self.owners[entry_indices],
            self.penalty - rank_distances,
            len(self.languages),
        )
        return self.languages[scores.argmax()], scores.max() / (
            self.penalty * len(doc_profile)
        )

    def identify(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        code_points = map_characters(
            f" {' '.join(texts)} ", _normalize_character, np.int64
        )
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        predictions = [
            (
                self.nearest(code_points[start : end + 1])
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, (start, end) in zip(texts, pairwise(offsets), strict=True)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )


def _load_profiles(profiles: DataFrame, document_size: int) -> _ProfileIndex:
    table = (
        profiles.select("lang", "ngram", "rank")
        .orderBy("ngram")
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles hold over {MAX_PROFILE_ROWS} n-grams, too many to send to every task"
        )
    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    ranks = table["rank"].to_numpy()
    penalty = max(document_size, int(ranks.max(initial=0)) + 1)
    return _ProfileIndex(
        languages.tolist(),
        table["ngram"].to_numpy(),
        language_indices,
        ranks,
        document_size,
        penalty,
    )


def identify_language(
    docs: DataFrame,
    profiles: DataFrame,
    document_size: int = DOCUMENT_PROFILE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the columns ``lang_pred`` (the language of the nearest profile) and ``score``.

    The distance is the sum of rank differences between the full text's ``document_size`` most frequent n-grams
    and the profile; n-grams missing from the profile incur the maximum penalty. The score is
    ``1 - distance / max_distance``. Ties go to the language that sorts first. Null texts and texts without
    letters get ``und`` and 0, as do all texts when ``profiles`` is empty. Rows are classified independently.
    """
    prediction = map_texts(
        text_column,
        _load_profiles(profiles, document_size).identify,
        "lang_pred string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
