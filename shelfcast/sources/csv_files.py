"""Read and write folders of CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructType

from shelfcast.functions.csv_text import DIALECT
from shelfcast.functions.values import nan_to_null
from shelfcast.sources.csv_records import (
    CsvOptions,
    CsvTable,
    split_documents_into_records,
    parse_with_inferred_schema,
    convert_lines_to_records,
)
from shelfcast.sources.scratch import staged

# Spark's default timestamp formats would truncate microseconds.
_WRITE_OPTIONS = {
    **DIALECT,
    "header": True,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so cap the number of records per output file.
RECORDS_PER_FILE = 1_000_000


def read_file_records(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read records from a CSV file, or recursively from a folder, in the format expected by ``csv_records``.

    By default, each file is read in full by a single task. With ``multi_line=False``, fields must not span
    lines, and files of any size can be split across tasks.
    """
    source = spark.read.text(path, wholetext=multi_line, recursiveFileLookup=True)
    if multi_line:
        return split_documents_into_records(
            source.select("_metadata.file_path", "value"), "file_path", "value"
        )
    lines = source.select("_metadata.file_path", "_metadata.file_block_start", "value")
    # Materialize the line IDs: they depend on the scan's partitioning, which can change between passes.
    lines_with_ids = staged(
        lines.withColumn("line", monotonically_increasing_id()), "csv-lines"
    )
    return convert_lines_to_records(
        lines_with_ids, "file_path", ["file_block_start", "line"], "value"
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    multi_line: bool = True,
) -> CsvTable:
    """Read arbitrary CSV files as one table, taking column names from headers and inferring types from all records."""
    return parse_with_inferred_schema(
        read_file_records(spark, path, multi_line), options
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Nulls, NaNs and empty strings are written as empty fields."""
    normalized = df.select(
        [nan_to_null(field).alias(field.name) for field in df.schema]
    )
    normalized.write.options(
        **_WRITE_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def reload_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, preserving strings such as ``NA`` and failing on malformed records."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return spark.read.options(
        **_WRITE_OPTIONS, multiLine=has_string_columns, mode="FAILFAST"
    ).csv(path, schema=schema)
