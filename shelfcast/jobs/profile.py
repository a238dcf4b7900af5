"""Data profiling reports for CSV folders (including chart data) and for collections of tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, struct

from shelfcast.execution import map_concurrently
from shelfcast.operators.correlation import compute_correlation_matrix
from shelfcast.operators.frequencies import (
    compute_discrete_histogram,
    two_way_counts,
    value_counts,
)
from shelfcast.operators.inference import TYPE_LABELS
from shelfcast.operators.preview import scatter_points
from shelfcast.operators.profile import (
    STATISTICS,
    profile_columns,
    describe_numeric,
    select_numeric,
)
from shelfcast.sources.csv_files import read_file_records
from shelfcast.sources.csv_records import CsvOptions, parse_with_inferred_schema
from shelfcast.sources.tables import create_metadata_df, publish_table, write_table
from shelfcast.sources.versions import publishing

POSITION = "_position"


@dataclass(frozen=True)
class ChartConfig:
    """Chart settings for a report. Every chart shows the same ``outcome`` column.

    The outcome gets value counts, a histogram and a cross-tabulation against ``by``. ``scatters`` maps each
    column to plot against the outcome to the number of leading rows to show.
    """

    outcome: str
    by: str
    scatters: Mapping[str, int]


SURVIVAL_CHARTS = ChartConfig(
    outcome="survived", by="pclass", scatters={"name": 25, "age": 50}
)


def scatter_charts(
    df: DataFrame, charts: ChartConfig, order_by: Sequence[str]
) -> DataFrame:
    """Union the points of all scatter charts, with the plotted column's name in ``chart``."""
    chart_dfs = [
        scatter_points(df, charts.outcome, column, order_by, n).select(
            lit(column).alias("chart"), "*"
        )
        for column, n in charts.scatters.items()
    ]
    return reduce(DataFrame.unionByName, chart_dfs)


def _column_profile(df: DataFrame) -> DataFrame:
    """Join column types, counts and statistics. Each join input has just one row per column."""
    rows = [
        (column_no, name, TYPE_LABELS[data_type])
        for column_no, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    profile = create_metadata_df(
        df.sparkSession, rows, "column_no bigint, column_name string, data_type string"
    )
    counts = profile_columns(df).select("column_name", "n_missing", "n_distinct")
    statistics = describe_numeric(select_numeric(df)).select("column_name", *STATISTICS)
    joined = profile.join(broadcast(counts), "column_name").join(
        broadcast(statistics), "column_name", "left"
    )
    return joined.select(*profile.columns, "n_missing", "n_distinct", *STATISTICS)


def profile_records(
    records: DataFrame,
    report_folder: str,
    charts: ChartConfig | None = None,
    options: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Combine records from CSV files, infer their schema, and publish the report tables atomically.

    The report contains ``files``, which accounts for every record, ``quarantine`` and, if there are any columns,
    ``columns`` and ``correlations``. With ``charts`` it also contains ``value_counts``, ``two_way_counts``,
    ``histogram`` and ``scatter_points``.
    """
    spark = records.sparkSession
    parsed = parse_with_inferred_schema(records, options, reserved=[POSITION])
    with_position = parsed.accepted(struct("file", "position").alias(POSITION))
    df = with_position.drop(POSITION)
    sections = {
        "columns": lambda: _column_profile(df),
        "correlations": lambda: compute_correlation_matrix(df),
    }
    sections = (sections if df.columns else {}) | {
        "files": parsed.report,
        "quarantine": parsed.rejected,
    }
    if charts is not None:
        sections["value_counts"] = lambda: value_counts(df, [charts.outcome])
        sections["two_way_counts"] = lambda: two_way_counts(
            df, charts.by, charts.outcome
        )
        sections["histogram"] = lambda: compute_discrete_histogram(df, [charts.outcome])
        if charts.scatters:
            sections["scatter_points"] = lambda: scatter_charts(
                with_position, charts, [POSITION]
            ).drop(POSITION)
    with publishing(spark, report_folder) as path:
        written = map_concurrently(
            spark,
            lambda name: write_table(sections[name](), f"{path}/{name}"),
            sections,
        )
    return dict(zip(sections, written, strict=True))


def profile_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    report_folder: str,
    charts: ChartConfig | None = None,
    options: CsvOptions = CsvOptions(),
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Run ``profile_records`` on a file, or recursively on a folder."""
    return profile_records(
        read_file_records(spark, csv_folder, multi_line), report_folder, charts, options
    )


def profile_tables(tables: Mapping[str, DataFrame], report_folder: str) -> DataFrame:
    """Publish a combined column profile for the given tables, which may have different schemas."""
    profiles = [
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return publish_table(reduce(DataFrame.unionByName, profiles), report_folder)
