"""Line-delimited CSV parsing, with each line validated independently.

Lines are read as text, so files are splittable across tasks and an unclosed quote corrupts only one record.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, concat_ws, isnull, left, length, when
from pyspark.sql.streaming import DataStreamReader

from shelfcast.execution import with_columns_once
from shelfcast.functions.csv_text import parse_record, has_field_count
from shelfcast.functions.parsing import is_not_missing, parse_field


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    separator: str | None = None,
) -> DataFrame:
    """Read the files in a folder recursively, returning ``source_file`` and ``line_text`` for each line.

    Lines are delimited by ``separator``, which defaults to LF or CRLF.
    """
    lines_df = reader.text(folder, lineSep=separator or "\n", recursiveFileLookup=True)
    line = col("value")
    if separator is None:
        line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return lines_df.select(
        col("_metadata.file_path").alias("source_file"), line.alias("line_text")
    )


def parse_lines(
    lines_df: DataFrame, fields: Mapping[str, str], header_prefix: str
) -> DataFrame:
    """Parse ``line_text`` into the declared ``fields``, skipping headers and empty lines.

    Adds the typed fields, ``reason`` and ``bad_fields``. ``reason`` is null for a valid line,
    ``shape`` for a wrong field count or malformed quoting, and otherwise ``date`` or ``number``.
    ``bad_fields`` lists the fields that failed to parse in a well-formed line.
    """
    line = col("line_text")
    raw_fields = col("_texts")
    records_df = lines_df.filter((line != "") & ~line.startswith(header_prefix))
    is_well_formed = has_field_count(line, len(fields), strict=True)
    records_df = with_columns_once(
        records_df, {"_texts": when(is_well_formed, parse_record(line, fields))}
    )
    records_df = with_columns_once(
        records_df,
        {name: parse_field(raw_fields[name], dtype) for name, dtype in fields.items()},
    )

    parse_errors = {
        name: when(isnull(name) & is_not_missing(raw_fields[name]), name)
        for name in fields
    }
    bad_dates = concat_ws(
        ",", *[parse_errors[name] for name, dtype in fields.items() if dtype == "date"]
    )
    records_df = with_columns_once(
        records_df, {"bad_fields": concat_ws(",", *parse_errors.values())}
    )
    reason = (
        when(raw_fields.isNull(), "shape")
        .when(bad_dates != "", "date")
        .when(col("bad_fields") != "", "number")
    )
    return records_df.select(
        *lines_df.columns, *fields, reason.alias("reason"), "bad_fields"
    )
