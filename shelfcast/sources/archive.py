"""Prepare files archived as one table row per line for reprocessing by the file jobs."""

from pyspark.sql import DataFrame

from shelfcast.execution import ensure_min_partitions
from shelfcast.sources.csv_records import convert_lines_to_records

# Archived records may contain embedded newlines, so restored records use a delimiter that does not occur in text.
RECORD_SEPARATOR = "\N{RECORD SEPARATOR}\U0010ffff\n"


def restore_lines(
    lines: DataFrame, folder: str, separator: str = RECORD_SEPARATOR
) -> None:
    """Append ``line_text`` to a folder as text files, partitioned by ``file_name``.

    No shuffle is performed, so a file whose lines span multiple tasks is written as multiple part files.
    """
    sorted_lines = lines.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    sorted_lines.write.mode("append").partitionBy("file_name").text(
        folder, lineSep=separator
    )


def parse_archived_records(lines: DataFrame) -> DataFrame:
    """Convert the archived lines of CSV files with headers to records, without restoring the files."""
    return convert_lines_to_records(
        ensure_min_partitions(lines), "file_name", ["line_no", "line_id"], "line_text"
    )
