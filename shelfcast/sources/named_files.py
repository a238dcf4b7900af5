"""Executor-side I/O for small files referenced by a path column. No folders are listed, and files may be missing.

Paths must be absolute or URIs supported by Arrow's file systems, and accessible from every executor.
"""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def _resolve_path(
    path: str, fs_cache: dict[tuple[str, str], tuple[FileSystem, str]]
) -> tuple[FileSystem, str]:
    scheme, host = cache_key = urlsplit(path)[:2]
    if cache_key not in fs_cache:
        is_local = scheme in ("", "file")
        fs_cache[cache_key] = (
            (LocalFileSystem(), "")
            if is_local
            else FileSystem.from_uri(f"{scheme}://{host}/")
        )
    file_system, root = fs_cache[cache_key]
    return file_system, root.rstrip("/") + path.removeprefix(f"{scheme}:").removeprefix(
        f"//{host}"
    )


def _read_bytes(file_system: FileSystem, path: str) -> bytes | None:
    if file_system.get_file_info(path).type != FileType.File:
        return None
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_file_content(path_col: Column) -> Column:
    """Read the file at each path as bytes, returning null if the path is null or no such file exists."""

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_cache = {}
        for paths in batches:
            for path in paths.to_pylist():
                yield pa.array(
                    [_read_bytes(*_resolve_path(path, fs_cache)) if path else None],
                    pa.binary(),
                )

    return arrow_udf(read_batches, "binary").asNondeterministic()(path_col)


def write_files(files_df: DataFrame, path_col: str, content_col: str) -> None:
    """Write each row's non-null content to its path. Parent folders must exist. Task retries are idempotent."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for batch in batches:
            for path, content in zip(batch[path_col], batch[content_col], strict=True):
                file_system, resolved_path = _resolve_path(path.as_py(), fs_cache)
                with file_system.open_output_stream(
                    resolved_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [len(batch)]})

    files_df.select(path_col, content_col).dropna().mapInArrow(
        write_batches, "files long"
    ).agg(F.sum("files")).collect()
