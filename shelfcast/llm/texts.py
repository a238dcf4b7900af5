"""Helpers for processing Arrow batches in Python as size-bounded chunks of complete texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from shelfcast.functions.values import named

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20


def to_valid_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``chunk_bytes`` bytes. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    boundaries = [*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    column: str,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of complete, non-null texts and return a column of ``data_type``."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    return arrow_udf(map_chunks, data_type)(to_valid_text(column))


def map_characters(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map ``func`` over the characters of a text, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
    return lookup[code_points]


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays that were split by a mask, restoring the original row order."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def as_lists(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Split values into one list per start offset."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
