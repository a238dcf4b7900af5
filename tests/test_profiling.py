import math
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from shelfcast.operators import frequencies, quantiles, ranking
from shelfcast.operators.correlation import compute_correlation_matrix
from shelfcast.operators.frequencies import (
    compute_discrete_histogram,
    two_way_counts,
    value_counts,
)
from shelfcast.operators.preview import get_first_rows, sample_per_group
from shelfcast.operators.profile import (
    profile_columns,
    get_column_types,
    describe_numeric,
    count_distinct_values,
    count_nulls,
    profile_numeric_columns,
    select_numeric,
)
from shelfcast.operators.sketches import find_frequent_values
from shelfcast.plans import profiling
from tests.support import assert_rows_equal, collect_column, table


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [
        (1, 1.0, "a", date(2021, 1, 1), Decimal("1.50"), True),
        (2, math.nan, "", None, Decimal("1.50"), None),
        (3, None, None, None, None, False),
        (4, 1.0, "A", date(2021, 1, 1), Decimal("3.00"), False),
    ]
    return table(
        spark,
        "id int, `unit.price` double, `a``b` string, day date, cost decimal(5,2), flag boolean",
        rows,
    )


def test_derives_types_and_numeric_columns_from_schema(mixed):
    types = collect_column(get_column_types(mixed), "data_type", "column_no")
    assert types == ["integer", "float", "text", "date", "decimal", "boolean"]
    assert select_numeric(mixed).columns == ["id", "unit.price", "cost"]


def test_counts_nan_as_null_and_empty_string_as_value(mixed):
    assert_rows_equal(
        count_nulls(mixed), list(zip(mixed.columns, [0, 2, 1, 2, 1, 1], strict=True))
    )
    for exact in (True, False):
        assert_rows_equal(
            count_distinct_values(mixed, exact=exact),
            list(zip(mixed.columns, [4, 1, 3, 1, 2, 2], strict=True)),
        )


@pytest.mark.parametrize("exact", [True, False])
def test_distinct_count_compares_numbers_by_value(spark, exact):
    df = table(spark, "zero double, big bigint", [(0.0, 2**60), (-0.0, 2**60 + 1)])
    assert_rows_equal(count_distinct_values(df, exact=exact), [("zero", 1), ("big", 2)])


def test_describe_interpolates_quartiles(mixed):
    expected = [
        ("id", 4, 0, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("unit.price", 2, 2, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("cost", 3, 1, 2.0, math.sqrt(0.75), 1.5, 1.5, 1.5, 2.25, 3.0),
    ]
    assert_rows_equal(describe_numeric(mixed), expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_grouped_numeric_profile_matches_numpy(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", 5)
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_CELLS", broadcast_limit)
    rng = np.random.default_rng(2)
    groups = {
        "uneven": np.repeat(1e6 + rng.random(60), rng.integers(1, 9, 60)),
        None: np.array([-0.0, 0.0, 0.0, 4.0]),
    }
    rows = [
        (key, value)
        for key in groups
        for value in [*groups[key], None, math.nan, math.inf]
    ] + [("void", None)]
    expected = [
        (
            key,
            "x",
            len(values),
            3,
            len(set(values)),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for key, values in groups.items()
    ]
    profile_df = profile_numeric_columns(
        table(spark, "k string, x double", rows), ["k"]
    )
    assert_rows_equal(profile_df, [*expected, ("void", "x", 0, 1, 0, *[None] * 7)])


def test_empty_table_profile_includes_columns(spark):
    empty_df = table(spark, "x double", [])
    assert_rows_equal(describe_numeric(empty_df), [("x", 0, 0, *[None] * 7)])
    assert_rows_equal(
        describe_numeric(empty_df, exact=False), [("x", 0, 0, *[None] * 7)]
    )
    assert_rows_equal(profile_numeric_columns(empty_df), [("x", 0, 0, 0, *[None] * 7)])
    assert_rows_equal(profile_columns(empty_df), [(1, "x", 0, 0, 0, None, None, None)])
    assert_rows_equal(compute_correlation_matrix(empty_df), [("x", "x", 0, None)])
    assert_rows_equal(compute_discrete_histogram(empty_df, ["x"]), [])


def test_statistics_are_empty_without_numeric_columns(spark):
    string_df = table(spark, "x string", [("a",)])
    assert describe_numeric(string_df).isEmpty()
    assert compute_correlation_matrix(string_df).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_quantiles_stay_exact_when_cells_are_split(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", 5)
    monkeypatch.setattr(quantiles, "PIECES_PER_CELL", 64)
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_CELLS", broadcast_limit)
    rng = np.random.default_rng(1)
    groups = {
        "dense": 1e9 + rng.random(1500),
        "hot value": np.r_[np.full(700, 3.0), rng.normal(3, 0.001, 801)],
        "wide": rng.choice([-1, 1], 1000) * 10.0 ** rng.uniform(-300, 300, 1000),
        "signed zeros": np.array([-1.0, -0.0, 0.0, 0.0, 5e-324, 2.0]),
        None: np.array([7.0]),
    }
    df = table(
        spark,
        "k string, value double",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    probabilities = {"low": 0.0, "a": 0.25, "b": 0.5, "c": 0.9, "high": 1.0}
    actual = {
        row.k: list(row[1:])
        for row in quantiles.compute_exact_quantiles(df, ["k"], probabilities).collect()
    }
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-13, abs=0
        )


def test_stddev_is_numerically_stable_for_large_values(spark):
    df = spark.range(1000).select((col("id") % 3 + 1e9).alias("x"))
    assert describe_numeric(df).first()["std"] == pytest.approx(
        np.std(np.arange(1000) % 3, ddof=1)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_row_numbers_are_consecutive_across_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_SLICES", broadcast_limit)
    rows = [
        (key, -index)
        for key, size in [("hot", 500), (None, 40), ("single", 1)]
        for index in range(size)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ranking.add_row_numbers(
            table(spark, "k string, v int", rows), [desc("v")], "place", ["k"]
        )
        assert_rows_equal(numbered_df, [(key, value, 1 - value) for key, value in rows])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_value_counts_break_ties_lexicographically(spark):
    df = table(spark, "x int", [(9,), (10,), (2,), (2,), (None,)])
    assert_rows_equal(
        value_counts(df, ["x"]), [("x", "2", 2, 1), ("x", "10", 1, 2), ("x", "9", 1, 3)]
    )


def test_two_way_counts_and_first_rows_handle_special_characters_in_column_names(mixed):
    assert_rows_equal(
        two_way_counts(mixed, "unit.price", "a`b"), [(1.0, "a", 1), (1.0, "A", 1)]
    )
    assert [row.id for row in get_first_rows(mixed, ["a`b"], 2).collect()] == [3, 2]


def test_histogram_includes_empty_bins_and_rounds_half_up(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "BINS_PER_BLOCK", 2)
    values = [-1.5, -0.5, 0.49999999999999994, 2.5, math.nan, math.inf, None]
    histogram_df = compute_discrete_histogram(
        table(spark, "x double", [(value,) for value in values]), ["x"]
    )
    assert_rows_equal(
        histogram_df, [("x", -1, 1), ("x", 0, 2), ("x", 1, 0), ("x", 2, 0), ("x", 3, 1)]
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 3000, "hot")
        .when(bucket < 3050, "")
        .when(bucket < 3089, "too rare")
        .otherwise(F.hex("id"))
    )
    rows = find_frequent_values(
        spark.range(300_000).select(value.alias("x")), ["x"], 0.005, 0.001
    ).collect()
    assert {row.value_text: row.approx_count for row in rows} == pytest.approx(
        {"hot": 90_000, "": 1500}, abs=300
    )


def test_sampling_is_independent_of_row_order(spark):
    df = spark.range(3000).withColumn("k", when(col("id") >= 5, "large"))
    sample_df = sample_per_group(df, ["k"], "id", 200, seed=42)
    assert Counter((row.k, row.n_group) for row in sample_df.collect()) == {
        ("large", 2995): 200,
        (None, 5): 5,
    }
    assert_rows_equal(
        sample_per_group(
            df.orderBy(desc("id")).repartition(3), ["k"], "id", 200, seed=42
        ),
        sample_df,
    )
    assert (
        sample_df.intersect(sample_per_group(df, ["k"], "id", 200, seed=7)).count() < 60
    )
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        sample_per_group(df, ["k"], "id", 10**6, seed=42)


def test_scatter_sample_preserves_group_distributions(spark, medium_tables):
    passengers_pdf = pd.read_parquet(f"{medium_tables}/passengers.parquet").dropna(
        subset=["survived", "age"]
    )
    sample_pdf = profiling.scatter_sample(spark, medium_tables).toPandas()
    for survived, group in passengers_pdf.groupby("survived"):
        group_sample = sample_pdf[sample_pdf.survived == survived]
        assert group_sample.passenger_id.nunique() == min(200, len(group))
        assert set(group_sample.n_group) == {len(group)}
        for name in ("age", "passenger_id"):
            assert (
                max(
                    abs((group_sample[name] <= x).mean() - (group[name] <= x).mean())
                    for x in group_sample[name]
                )
                < 0.15
            )


@pytest.fixture(params=["medium_tables", "odd_tables"])
def inventory_case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, pd.read_parquet(f"{data_dir}/store_inventory.parquet")


def test_approximate_quartiles_are_within_rank_error_bound(spark, inventory_case):
    data_dir, inventory_pdf = inventory_case
    rows = profiling.approx_describe(spark, data_dir).collect()
    assert {row.column_name for row in rows} == set(
        inventory_pdf.select_dtypes("number")
    )
    for row in rows:
        values = inventory_pdf[row.column_name][
            np.isfinite(inventory_pdf[row.column_name])
        ]
        assert (row.n, row.mean, row.std) == pytest.approx(
            (len(values), values.mean(), values.std())
        )
        for probability, estimate in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert (values < estimate).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * row.n - 1


def test_stored_sketches_estimate_monthly_and_overall_distinct_counts(
    spark, inventory_case
):
    data_dir, inventory_pdf = inventory_case
    periods = dict(
        list(inventory_pdf.groupby(inventory_pdf.received_at.dt.strftime("%Y-%m")))
    ) | {"all": inventory_pdf}
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == len(periods) * len(inventory_pdf.columns)
    for row in rows:
        values = periods[row.load_period][row.column_name]
        assert row.n_present == values.count()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.04)


def test_finds_all_frequent_inventory_values(spark, inventory_case):
    data_dir, inventory_pdf = inventory_case
    rows = profiling.approx_frequent_values(spark, data_dir).collect()
    for name in ("store_id", "product_id", "units_sold", "weather_condition"):
        counts = (
            inventory_pdf[name].dropna().convert_dtypes().astype(str).value_counts()
        )
        approx_counts = {
            row.value_text: row.approx_count for row in rows if row.column_name == name
        }
        n = counts.sum()
        assert (
            set(counts[counts >= 0.005 * n].index)
            <= set(approx_counts)
            <= set(counts[counts >= 0.004 * n].index)
        )
        assert approx_counts == pytest.approx(
            counts[list(approx_counts)].to_dict(), abs=0.001 * n
        )
