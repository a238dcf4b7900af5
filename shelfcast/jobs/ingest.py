"""Load CSV files into typed tables, quarantining invalid records for the data producer to fix."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.execution import run_concurrently
from shelfcast.retail import EXPORT_HEADERS, INVENTORY_FIELDS, INVENTORY_HEADER_PREFIX
from shelfcast.sources.csv_files import read_file_records
from shelfcast.sources.csv_lines import parse_lines, read_lines
from shelfcast.sources.csv_records import (
    CsvOptions,
    CsvTable,
    parse_with_declared_schema,
    parse_with_inferred_schema,
)
from shelfcast.sources.scratch import staged
from shelfcast.sources.tables import write_table
from shelfcast.sources.versions import publishing

# Lineage columns that identify the source file and record of each loaded row.
ORIGIN = {"source_file": "file", "source_record": "position"}


class IngestResult(NamedTuple):
    """Typed rows that passed validation, and the raw text of those that did not."""

    accepted: DataFrame
    rejected: DataFrame


class LoadOutputs(NamedTuple):
    """The load job's published tables, read back from storage, and each column's original CSV header."""

    table: DataFrame
    quarantine: DataFrame
    report: DataFrame
    headings: Mapping[str, str]


def parse_inventory(lines: DataFrame) -> DataFrame:
    """Parse and validate the ``line_text`` of inventory files."""
    return parse_lines(lines, INVENTORY_FIELDS, INVENTORY_HEADER_PREFIX)


def split_valid_and_rejected(parsed: DataFrame) -> IngestResult:
    """Split parsed inventory lines into valid typed rows and quarantined records."""
    return IngestResult(
        parsed.filter(col("reason").isNull()).select(*INVENTORY_FIELDS),
        parsed.filter(col("reason").isNotNull()).drop(*INVENTORY_FIELDS),
    )


def write_inventory(
    spark: SparkSession, csv_folder: str, path: str, separator: str | None = None
) -> IngestResult:
    """Parse the files once, writing ``outcome=accepted`` and ``outcome=rejected`` below a new path."""
    is_rejected = col("reason").isNotNull()
    parsed = parse_inventory(read_lines(spark.read, csv_folder, separator)).withColumns(
        {
            "source_file": when(is_rejected, col("source_file")),
            "line_text": when(is_rejected, col("line_text")),
            "outcome": when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    return split_valid_and_rejected(
        write_table(parsed, path, split_by="outcome").drop("outcome")
    )


def ingest_inventory(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    separator: str | None = None,
) -> IngestResult:
    """Atomically publish a CSV folder's valid and quarantined rows. A rerun replaces both.

    Records are terminated by ``separator``, which defaults to LF or CRLF.
    """
    with publishing(spark, output_folder) as path:
        return write_inventory(spark, csv_folder, path, separator)


def _write_tables(tables: Mapping[str, DataFrame], path: str) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        [partial(write_table, df, f"{path}/{name}") for name, df in tables.items()],
    )


def _build_audit_tables(table: CsvTable) -> dict[str, DataFrame]:
    return {"quarantine": table.rejected(), "report": table.report()}


def load_records(
    records: DataFrame, output_folder: str, options: CsvOptions = CsvOptions()
) -> LoadOutputs:
    """Infer the schema of CSV records and publish a typed ``table``, a ``quarantine`` and a per-file ``report``."""
    table = parse_with_inferred_schema(records, options, reserved=list(ORIGIN))
    accepted = table.accepted(
        *[col(source).alias(name) for name, source in ORIGIN.items()]
    )
    with publishing(records.sparkSession, output_folder) as path:
        return LoadOutputs(
            *_write_tables({"table": accepted} | _build_audit_tables(table), path),
            table.headings,
        )


def load_csv_folder(
    spark: SparkSession,
    path: str,
    output_folder: str,
    options: CsvOptions = CsvOptions(),
    multi_line: bool = True,
) -> LoadOutputs:
    """Run ``load_records`` on a file, or recursively on a folder."""
    return load_records(
        read_file_records(spark, path, multi_line), output_folder, options
    )


def ingest_exports(
    records: DataFrame, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Parse sales exports by header and return valid rows, writing ``quarantine`` and ``report`` under ``path``."""
    table = parse_with_declared_schema(
        records, EXPORT_HEADERS, INVENTORY_FIELDS, options
    ).stored(partial(staged, label="exports"))
    _write_tables(_build_audit_tables(table), path)
    return table.accepted()
