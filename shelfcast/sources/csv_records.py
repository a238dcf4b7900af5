"""Parse CSV files with headers and varying schemas into one table, accepting or quarantining each record.

Files are first split into *records*: rows of ``file``, ``position``, ``text``, ``is_header``, the file's
``headings`` and a ``file_is_well_quoted`` flag. Each record is resolved against its own file's header, so both
the set of columns and their order may differ between files.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    forall,
    get,
    greatest,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from shelfcast.execution import with_columns_once
from shelfcast.functions.csv_text import (
    is_well_quoted,
    split_fields,
    split_records,
    unquote,
)
from shelfcast.functions.parsing import (
    COMMON_MISSING_TOKENS,
    MISSING_TOKENS,
    null_if_missing,
    parse_as,
    parse_date,
)
from shelfcast.functions.values import named, deduplicate_column_names
from shelfcast.operators.inference import infer_types
from shelfcast.sources.scratch import staged

MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options. The defaults suit exports from spreadsheets and other programs."""

    missing: Sequence[str] = COMMON_MISSING_TOKENS
    # Spark datetime patterns accepted for declared date columns, in addition to yyyy-MM-dd.
    date_patterns: Sequence[str] = ("M/d/yyyy", "yyyy-M-d", "yyyyMMdd")
    # Positional column names that override each file's header.
    columns: Sequence[str] | None = None
    pad_short_records: bool = True
    allow_stray_quotes: bool = False
    # Whether type inference recognises infinities and booleans.
    special_values: bool = True


def fixed_schema_options(columns: Sequence[str]) -> CsvOptions:
    """Return the options for a fixed-schema feed whose records must have exactly these columns."""
    return CsvOptions(
        MISSING_TOKENS,
        (),
        columns,
        pad_short_records=False,
        allow_stray_quotes=True,
        special_values=False,
    )


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV records, each with either a ``fields`` struct or its raw ``text`` and a rejection ``reason``."""

    records: DataFrame
    # Maps each field name to its original header name.
    headings: Mapping[str, str]

    def stored(self, materialise: Callable[[DataFrame], DataFrame]) -> "CsvTable":
        """Return a copy whose records are written and read back by ``materialise``, so files are parsed only once."""
        return replace(self, records=materialise(self.records))

    def accepted(self, *extra_columns: Column | str) -> DataFrame:
        """Return the accepted records, with any ``extra_columns`` followed by one column per field."""
        return self.records.filter("NOT is_header AND reason IS NULL").select(
            *extra_columns, "fields.*"
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined records, including the header and every record of each rejected file."""
        return self.records.filter("reason IS NOT NULL").select(
            "file", "position", "is_header", "reason", "text"
        )

    def report(self) -> DataFrame:
        """Count the data records read, accepted, accepted after padding, and rejected for each file."""
        is_data = ~col("is_header")
        is_valid = col("reason").isNull()
        return self.records.groupBy("file").agg(
            count_if(is_data).alias("n_read"),
            count_if(is_data & is_valid).alias("n_accepted"),
            count_if(is_data & is_valid & col("is_short")).alias("n_padded"),
            count_if(is_data & ~is_valid).alias("n_rejected"),
        )


def _parse_header(header: Column) -> Column:
    return transform(split_fields(header), unquote)


def split_documents_into_records(
    documents_df: DataFrame, file_col: str, content_col: str
) -> DataFrame:
    """Split whole-file contents into one row per record, with the header at position 0.

    Records end in LF or CRLF, quoted fields may span lines, and lines containing only spaces are skipped.
    A null or empty file produces a single header record with null text.
    """
    raw_records = F.filter(
        split_records(named(content_col)), lambda record: ltrim(record) != ""
    )
    files_df = with_columns_once(
        documents_df.select(named(file_col).alias("file"), named(content_col)),
        {"texts": raw_records},
    )
    file_metadata = {
        "headings": _parse_header(get("texts", 0)),
        "file_is_well_quoted": forall("texts", is_well_quoted),
    }
    exploded_records = posexplode_outer("texts").alias("position", "text")
    records_df = with_columns_once(files_df, file_metadata).select(
        "file", *file_metadata, exploded_records
    )
    return records_df.fillna({"position": 0}).withColumn(
        "is_header", col("position") == 0
    )


def convert_lines_to_records(
    lines_df: DataFrame, file_col: str, order_by: Sequence[str], text_col: str
) -> DataFrame:
    """Convert each non-empty line to a record, so malformed quoting cannot corrupt other records.

    A file's header is its first line by ``order_by``, which must be unique within the file.
    """
    records_df = lines_df.select(
        named(file_col).alias("file"),
        struct(*order_by).alias("position"),
        named(text_col).alias("text"),
    )
    records_df = records_df.filter(col("text") != "")
    first_line = F.min(struct("position", "text"))
    headers_df = records_df.groupBy("file").agg(
        first_line["position"].alias("start"),
        _parse_header(first_line["text"]).alias("headings"),
    )
    # Staging gives the headers a known size: Spark broadcasts them if small, and otherwise splits the skewed join.
    records_df = records_df.join(staged(headers_df, "csv-headers"), "file")
    return records_df.withColumns(
        {"is_header": col("position") == col("start"), "file_is_well_quoted": lit(True)}
    )


def _validate_file_headers(
    records_df: DataFrame, options: CsvOptions, has_invalid_header: Column
) -> DataFrame:
    """Add ``file_fault``, the file-level rejection reason, to each record."""
    if options.columns is not None:
        records_df = records_df.withColumn("headings", lit(list(options.columns)))
    has_invalid_quoting = ~col("file_is_well_quoted") & lit(
        not options.allow_stray_quotes
    )
    return records_df.withColumn(
        "file_fault",
        when(has_invalid_quoting, "file quoting").when(has_invalid_header, "headings"),
    )


def _split_record_fields(
    records_df: DataFrame, headings: Mapping[str, str], options: CsvOptions
) -> DataFrame:
    """Split records into string ``fields`` by header name, and set ``reason`` for malformed records."""
    parts = col("parts")
    text = col("text")
    column_count = size("headings")
    split_df = with_columns_once(records_df, {"parts": split_fields(text)})
    indices = {
        name: (array_position("headings", heading) - 1).cast("int")
        for name, heading in headings.items()
    }
    projected_df = split_df.withColumn(
        "fields",
        struct(*[get(parts, index).alias(name) for name, index in indices.items()]),
    )
    fields = [
        null_if_missing(unquote(col("fields")[name]), options.missing).alias(name)
        for name in headings
    ]
    record_error = (
        when(col("is_header"), None)
        .when(lit(not options.allow_stray_quotes) & ~is_well_quoted(text), "quoting")
        .when(size(parts) > column_count, "too long")
        .when(
            lit(not options.pad_short_records) & (size(parts) < column_count),
            "too short",
        )
    )
    status_cols = {
        "reason": coalesce("file_fault", record_error),
        "is_short": size(parts) < column_count,
    }
    validated_df = with_columns_once(
        projected_df, status_cols | {"texts": struct(*fields)}
    )
    return validated_df.select(
        "file",
        "position",
        "is_header",
        "text",
        *status_cols,
        col("texts").alias("fields"),
    )


def _finalise_table(records_df: DataFrame, headings: Mapping[str, str]) -> CsvTable:
    is_rejected = col("reason").isNotNull()
    payload_cols = {
        "text": when(is_rejected, col("text")),
        "fields": when(~is_rejected, col("fields")),
    }
    return CsvTable(records_df.withColumns(payload_cols), headings)


def _collect_column_names(records_df: DataFrame) -> list[str]:
    """Collect the distinct header names of the accepted files, in order of first occurrence."""
    headers_df = records_df.filter("is_header AND file_fault IS NULL")
    exploded_df = headers_df.select(
        "file", posexplode("headings").alias("place", "heading")
    )
    first_seen_df = exploded_df.groupBy("heading").agg(
        F.min(struct("file", "place")).alias("first")
    )
    headings = [
        row.heading for row in first_seen_df.orderBy("first").take(MAX_COLUMNS + 1)
    ]
    if len(headings) > MAX_COLUMNS:
        raise ValueError(
            f"The files have over {MAX_COLUMNS} different headings; do they lack header lines?"
        )
    return headings


def parse_with_inferred_schema(
    records_df: DataFrame,
    options: CsvOptions = CsvOptions(),
    reserved: Sequence[str] = (),
) -> CsvTable:
    """Parse records into the union of the accepted files' columns, inferring the narrowest type for each.

    Files with malformed quoting or with empty or duplicate header names are rejected, as are records with more fields
    than their header. Underscores are added to names that would collide in Spark with another or a ``reserved`` name.
    """
    header = col("headings")
    records_df = _validate_file_headers(
        records_df,
        options,
        array_contains(header, "") | (array_distinct(header) != header),
    )
    source_names = (
        _collect_column_names(records_df)
        if options.columns is None
        else options.columns
    )
    headings = dict(
        zip(
            deduplicate_column_names([*reserved, *source_names])[len(reserved) :],
            source_names,
            strict=True,
        )
    )
    raw_table = _finalise_table(
        _split_record_fields(records_df, headings, options), headings
    )
    if headings:
        raw_table = raw_table.stored(lambda df: staged(df, "csv-text"))
    types = infer_types(raw_table.accepted(), options.special_values)
    fields = struct(
        *[
            col("fields")[name].try_cast(data_type).alias(name)
            for name, data_type in types.items()
        ]
    )
    return CsvTable(raw_table.records.withColumn("fields", fields), headings)


def parse_with_declared_schema(
    records_df: DataFrame,
    headings: Mapping[str, str],
    types: Mapping[str, str],
    options: CsvOptions = CsvOptions(),
) -> CsvTable:
    """Parse records into the declared columns and types, ignoring other columns and using the first of any duplicates.

    Files missing a column are rejected, as are records with too many fields, malformed quoting or an unparseable value.
    """

    def parse_value(text: Column, data_type: str) -> Column:
        patterns = options.date_patterns if data_type == "date" else ()
        return coalesce(
            parse_as(text, data_type),
            *[parse_date(text, pattern) for pattern in patterns],
        )

    has_missing_column = greatest(
        lit(False),
        *[~array_contains("headings", heading) for heading in headings.values()],
    )
    raw_df = _split_record_fields(
        _validate_file_headers(records_df, options, has_missing_column),
        headings,
        options,
    )
    raw_fields = col("fields")
    values = struct(
        *[parse_value(raw_fields[name], types[name]).alias(name) for name in headings]
    )
    parse_errors = [
        when(
            ~col("is_header")
            & raw_fields[name].isNotNull()
            & col("values")[name].isNull(),
            f"unreadable {heading}",
        )
        for name, heading in headings.items()
    ]
    typed_df = with_columns_once(raw_df, {"values": values})
    typed_df = typed_df.withColumns(
        {"reason": coalesce("reason", *parse_errors), "fields": col("values")}
    )
    return _finalise_table(typed_df.drop("values"), headings)
