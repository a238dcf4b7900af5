"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from shelfcast.plans import accuracy, forests, preparation, profiling


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query):
        query(spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.item_lag_features,
        preparation.item_forward_fill,
        preparation.item_zero_filled_units,
        preparation.item_series_readiness,
        preparation.next_day_requests,
        accuracy.baseline_holdout_kpis,
        accuracy.rolling_origin_baseline,
        accuracy.feature_target_correlations,
        accuracy.store_autocorrelation,
    ],
)
def test_series_queries_aggregate_before_shuffle_and_reuse_partitioning(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert re.search(
        r"Exchange[^\n]*\n[^\n]* HashAggregate[^\n]*partial_",
        plan[plan.rindex("Exchange") :],
    )
    assert "SinglePartition" not in plan
    assert "received_at" not in plan
    assert "PushedFilters: [IsNotNull(store_id)" in plan


def test_previews_limit_rows_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(profiling.inventory_head_rows)
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(profiling.scatter_sample))


def test_all_levels_are_aggregated_in_one_pass(plan_of):
    plan = plan_of(preparation.daily_units_all_levels)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_low_cardinality_one_hot_encoding_avoids_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of(preparation.weather_one_hot)


def test_per_series_forests_use_explicit_partition_count(plan_of):
    assert "REPARTITION_BY_NUM" in plan_of(forests.forest_per_store_holdout)
