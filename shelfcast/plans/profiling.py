"""Table profiling plans: data types, summary statistics, frequencies, correlations and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.execution import ensure_min_partitions
from shelfcast.functions.values import all_not_null, finite
from shelfcast.jobs.incremental import RunningDistinctCounts
from shelfcast.jobs.profile import (
    SURVIVAL_CHARTS,
    profile_records,
    profile_tables,
    scatter_charts,
)
from shelfcast.operators.correlation import compute_correlation_matrix
from shelfcast.operators.frequencies import (
    compute_discrete_histogram,
    two_way_counts,
    value_counts,
)
from shelfcast.operators.preview import get_first_rows, sample_per_group
from shelfcast.operators.profile import (
    describe_numeric,
    count_distinct_values,
    count_nulls,
    profile_numeric_columns,
    get_table_info,
)
from shelfcast.operators.sketches import find_frequent_values
from shelfcast.retail import (
    ITEM_KEY,
    MANIFEST_FIELDS,
    MEASURES,
    STORE_KEY,
    UNITS,
    WEATHER,
)
from shelfcast.sources.csv_records import (
    split_documents_into_records,
    fixed_schema_options,
)
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load_table

BUSINESS_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def inventory_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-missing and missing counts for each inventory column."""
    return get_table_info(load_table(spark, data_dir, "store_inventory"))


def inventory_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric inventory columns."""
    return describe_numeric(load_table(spark, data_dir, "store_inventory")).drop(
        "n_missing"
    )


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric inventory columns in a single pass, using approximate quartiles."""
    return describe_numeric(
        load_table(spark, data_dir, "store_inventory"), exact=False
    ).drop("n_missing")


def inventory_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count for each inventory column."""
    return count_distinct_values(load_table(spark, data_dir, "store_inventory"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each inventory column's distinct count from persisted sketches, per arrival month and overall."""
    counts = RunningDistinctCounts(
        spark, create_scratch_folder(spark, "distinct-sketches"), "received_at"
    )
    counts.apply("history", load_table(spark, data_dir, "store_inventory"))
    return counts.read()


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, products, quantities and weather conditions that occur in at least 0.5% of inventory rows."""
    inventory = load_table(spark, data_dir, "store_inventory")
    return find_frequent_values(
        inventory, [*ITEM_KEY, UNITS, WEATHER], share=0.005, error=0.001
    )


def inventory_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five inventory rows in load order."""
    return get_first_rows(load_table(spark, data_dir, "store_inventory"), ["row_id"])


def store_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each store's model inputs to reveal sparse data, constant columns and outliers."""
    inventory = load_table(spark, data_dir, "store_inventory").filter(
        all_not_null(STORE_KEY)
    )
    return profile_numeric_columns(inventory.select(*STORE_KEY, *MEASURES), STORE_KEY)


def multi_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a combined profile of all columns in the business tables."""
    tables = {name: load_table(spark, data_dir, name) for name in BUSINESS_TABLES}
    return profile_tables(tables, create_scratch_folder(spark, "table-profiles"))


def passenger_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each passenger column."""
    return count_nulls(load_table(spark, data_dir, "passengers"))


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical passenger columns, ranked within each column."""
    return value_counts(
        load_table(spark, data_dir, "passengers"),
        ["survived", "pclass", "port", "cabin", "ticket"],
    )


def class_survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by travel class and survival outcome."""
    return two_way_counts(
        load_table(spark, data_dir, "passengers"), "pclass", "survived"
    )


def passenger_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of passenger survival, relatives and age, with one bin per integer."""
    return compute_discrete_histogram(
        load_table(spark, data_dir, "passengers"), ["survived", "relatives", "age"]
    )


def passenger_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric passenger columns."""
    return compute_correlation_matrix(load_table(spark, data_dir, "passengers"))


def passenger_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of survival against name and age for the first passengers by ID."""
    return scatter_charts(
        load_table(spark, data_dir, "passengers"), SURVIVAL_CHARTS, ["passenger_id"]
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample for plotting: 200 passengers with a known age per survival outcome."""
    points = load_table(spark, data_dir, "passengers").select(
        "passenger_id", "survived", "age"
    )
    eligible = points.filter(
        col("survived").isNotNull() & finite(col("age")).isNotNull()
    )
    return sample_per_group(eligible, ["survived"], "passenger_id", n=200, seed=42)


def profile_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job on the archived passenger manifests and return the column profile."""
    records = split_documents_into_records(
        ensure_min_partitions(load_table(spark, data_dir, "manifest_files")),
        "file_id",
        "content",
    )
    folder = create_scratch_folder(spark, "profile-job")
    return profile_records(
        records, folder, SURVIVAL_CHARTS, fixed_schema_options(list(MANIFEST_FIELDS))
    )["columns"]
