"""Helpers for building small test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql.functions import col, monotonically_increasing_id

from shelfcast.sources import storage
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import create_metadata_df

FIRST_DAY = date(2021, 1, 1)

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def day(offset):
    return FIRST_DAY + timedelta(days=int(offset))


def table(spark, schema, rows):
    return create_metadata_df(spark, rows, schema)


def make_series_df(spark, values_by_key):
    """Build daily series with columns ``k``, ``t`` and ``y`` from lists of values, omitting days that are None."""
    rows = [
        (key, day(offset), float(value))
        for key, values in values_by_key.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    return table(spark, "k string, t date, y double", rows)


def make_sales_df(spark, rows):
    """Build an inventory DataFrame from (store ID, product ID, day offset, units sold) tuples."""
    schema = "store_id bigint, product_id bigint, sale_date date, units_sold bigint"
    return table(
        spark,
        schema,
        [
            (store_id, product_id, day(offset), units)
            for store_id, product_id, offset, units in rows
        ],
    )


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression with ``values`` as column ``v`` and return the results in input order."""
    df = table(spark, f"i int, v {data_type}", enumerate(values))
    return [row[0] for row in df.orderBy("i").select(expression).collect()]


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def split_into_batches(df, n_batches):
    """Split rows round-robin into ``n_batches`` DataFrames, so that dates and duplicate rows span batches."""
    batched_df = checkpointed(
        df.withColumn("_batch", monotonically_increasing_id() % n_batches)
    )
    return [
        batched_df.filter(col("_batch") == batch_id).drop("_batch")
        for batch_id in range(n_batches)
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def fail_before_commit(folder_name=""):
    """Return a patch that fails a job after it writes its files to the named folder but before it commits."""
    original_create_text = storage.create_text

    def create_text_or_fail(spark, folder, name, text):
        if folder.endswith(f"{folder_name}/commits"):
            raise InterruptedError("stopped before the commit")
        original_create_text(spark, folder, name, text)

    return patch.object(storage, "create_text", create_text_or_fail)


@contextmanager
def periods_used(folder):
    """Yield the sets of period partitions read from and written to a stored table; the latter is filled on exit."""
    read_periods = set()
    written_periods = set()
    original_scan = StoredTable._scan
    existing_paths = set(Path(folder).glob("versions/*/*=*"))

    def scan_and_record(*args):
        df = original_scan(*args)
        read_periods.update(
            Path(path).parent.name.partition("=")[2]
            for path in df.inputFiles()
            if f"{folder}/" in path
        )
        return df

    with patch.object(StoredTable, "_scan", scan_and_record):
        yield read_periods, written_periods
    written_periods.update(
        path.name.partition("=")[2]
        for path in set(Path(folder).glob("versions/*/*=*")) - existing_paths
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [value is None for value in row],
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    )


def _values_equal(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order. Each may be a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(
            map(tuple, data if isinstance(data, list) else data.collect()),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _to_spark_type(duckdb_type):
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        dtypes = [
            (name, _to_spark_type(str(duckdb_type)))
            for name, duckdb_type in zip(result.columns, result.types, strict=True)
        ]
        return dtypes, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)
