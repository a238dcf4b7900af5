from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from shelfcast.functions.dates import month_label
from shelfcast.jobs.incremental import (
    CurrentForecasts,
    DailyTable,
    LagFeatureTable,
    RunningProfile,
)
from shelfcast.operators.features import add_history_features
from shelfcast.operators.sales import aggregate_daily_units
from shelfcast.plans import preparation_sql, updates_sql
from shelfcast.retail import DATE, ITEM_KEY, MEASURES, STORE_KEY, UNITS
from shelfcast.sources import storage, stored_table
from shelfcast.sources.batches import split_by_arrival, split_at_boundaries
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import load_table, publish_table, load_published_table
from shelfcast.sources.versions import (
    ConcurrentWriteError,
    CommitLog,
    NothingPublishedError,
    get_published_path,
    publishing,
    list_superseded_paths,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    periods_used,
    make_sales_df,
    split_into_batches,
    fail_before_commit,
    table,
)


def make_daily_df(spark, values_by_offset):
    return table(
        spark,
        "t date, v bigint",
        [(day(offset), value) for offset, value in values_by_offset.items()],
    )


@pytest.fixture
def monthly(spark, folder):
    return StoredTable(spark, folder, month_label(col("t")))


@pytest.fixture
def inventory(spark, odd_tables):
    return load_table(spark, odd_tables, "store_inventory")


def test_publish_overwrites_table_atomically(spark, folder):
    with pytest.raises(NothingPublishedError):
        get_published_path(spark, folder)
    publish_table(spark.range(5), folder)
    publish_table(spark.range(2), folder)
    with pytest.raises(PySparkException):
        publish_table(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), folder
        )
    assert_rows_equal(load_published_table(spark, folder), [(0,), (1,)])
    assert {*map(str, Path(folder).glob("versions/*"))} - {
        *list_superseded_paths(spark, folder)
    } == {get_published_path(spark, folder)}


def test_concurrent_write_raises_error(spark, folder):
    with pytest.raises(ConcurrentWriteError), publishing(spark, folder):
        publish_table(spark.range(1), folder)


def test_commit_log_lookups_do_not_list_files(spark, folder, monkeypatch):
    monkeypatch.delattr(storage, "matching_names")
    for batch_id in range(1, 20):
        CommitLog(spark, folder).commit({"batch": str(batch_id)})
        assert CommitLog(spark, folder).latest() == {"batch": str(batch_id)}
    assert [
        batch_id for batch_id in range(25) if str(batch_id) in CommitLog(spark, folder)
    ] == list(range(1, 20))


def test_append_writes_one_file_per_table_partition(spark, monthly):
    monthly.append(1, make_daily_df(spark, dict.fromkeys(range(59), 1)).repartition(8))
    assert len(monthly.read().inputFiles()) == 2


def test_upsert_rewrites_only_affected_partitions(spark, monthly, folder):
    monthly.upsert(1, make_daily_df(spark, {0: 1, 40: 2, 41: 3}), ["t"])
    snapshot_df = monthly.read()
    monthly.upsert(2, make_daily_df(spark, {40: 20, 42: 40}), ["t"])
    assert_rows_equal(
        monthly.read(), make_daily_df(spark, {0: 1, 40: 20, 41: 3, 42: 40})
    )
    assert_rows_equal(snapshot_df, make_daily_df(spark, {0: 1, 40: 2, 41: 3}))
    assert_rows_equal(monthly.read({"2021-01"}), make_daily_df(spark, {0: 1}))
    assert len(list(Path(folder).glob("versions/*/*=2021-01"))) == 1
    assert_rows_equal(
        spark.read.parquet(*list_superseded_paths(spark, folder)),
        make_daily_df(spark, {40: 2, 41: 3}),
    )


def test_add_is_idempotent_for_any_batch_id(spark, monthly):
    for batch_id in [1, "x-1", 11, "a/b *", 1, "a/b *", "x-1"]:
        monthly.add(batch_id, make_daily_df(spark, {0: 1}), ["t"])
    assert_rows_equal(monthly.read(), make_daily_df(spark, {0: 4}))


def test_partition_values_support_characters_escaped_in_paths(spark, folder):
    hourly_table = StoredTable(spark, folder, col("t").cast("timestamp_ntz"))
    for batch_id in range(2):
        hourly_table.add(batch_id, make_daily_df(spark, {0: 1}), ["t"])
    assert_rows_equal(hourly_table.read(), make_daily_df(spark, {0: 2}))


def test_interrupted_merge_leaves_table_unchanged(spark, monthly):
    monthly.add(1, make_daily_df(spark, {0: 1}), ["t"])
    with fail_before_commit(), pytest.raises(InterruptedError):
        monthly.add(2, make_daily_df(spark, {0: 10}), ["t"])
    assert_rows_equal(monthly.read(), make_daily_df(spark, {0: 1}))
    monthly.add(2, make_daily_df(spark, {0: 10}), ["t"])
    assert_rows_equal(monthly.read(), make_daily_df(spark, {0: 11}))


def test_empty_batches_preserve_schema_and_rows(spark, monthly):
    monthly.add(1, make_daily_df(spark, {}), ["t"])
    assert (monthly.read().dtypes, monthly.read().count()) == (
        [("t", "date"), ("v", "bigint")],
        0,
    )
    monthly.add(2, make_daily_df(spark, {0: 1}), ["t"])
    monthly.add(3, make_daily_df(spark, {}), ["t"])
    assert_rows_equal(monthly.read(), make_daily_df(spark, {0: 1}))


def test_appends_are_compacted_without_losing_rows(spark, monthly, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PERIOD", 2)
    for batch_id in range(5):
        monthly.append(
            batch_id,
            table(spark, "t date, v int", [(day(0), batch_id), (None, batch_id)]),
        )
    assert_rows_equal(
        monthly.read(), [(t, batch_id) for batch_id in range(5) for t in (day(0), None)]
    )
    assert (
        len({Path(path).parent for path in monthly.read({"2021-01"}).inputFiles()}) <= 2
    )


def test_split_by_arrival_assigns_each_row_to_one_batch(spark):
    df = table(spark, "at int", [(None,), (0,), (3,), (3,), (6,), (9,)])
    assert [batch_df.count() for batch_df in split_by_arrival(df, "at")] == [2, 2, 2]
    assert [
        batch_df.count() for batch_df in split_by_arrival(df.filter("at = 3"), "at")
    ] == [0, 0, 2]


def test_daily_table_matches_full_aggregation_with_reordered_and_replayed_batches(
    spark, odd_tables, inventory, folder
):
    batches = split_into_batches(inventory, 3)
    for batch_id in [2, 0, 2, 1, 0]:
        DailyTable(spark, folder, STORE_KEY).apply(batch_id, batches[batch_id])
    expected_sql = (
        f"SELECT * EXCLUDE (last_batch) FROM ({updates_sql.DAILY_TABLE_UPSERT})"
    )
    assert_matches_sql(
        DailyTable(spark, folder, STORE_KEY).read().drop("last_batch"),
        expected_sql,
        odd_tables,
    )


def test_lag_feature_refresh_matches_rebuild_after_failure_and_replay(
    spark, odd_tables, inventory, folder
):
    history_df, recent_df = split_at_boundaries(inventory, "sale_date", [day(60)])
    initial_df, late_df = split_into_batches(history_df, 2)
    feature_table = LagFeatureTable(spark, folder)
    feature_table.build(initial_df)
    feature_table.refresh(1, late_df)
    with fail_before_commit("features"), pytest.raises(InterruptedError):
        feature_table.refresh(2, recent_df)
    changes_df = feature_table.refresh(2, recent_df)
    assert {row.change_type for row in changes_df.collect()} == {"inserted"}
    assert_rows_equal(feature_table.refresh(2, recent_df), changes_df)
    assert feature_table.refresh(3, recent_df.limit(0)).isEmpty()
    assert_matches_sql(
        feature_table.read(), preparation_sql.ITEM_LAG_FEATURES, odd_tables
    )


def test_lag_feature_refresh_prunes_partitions_outside_lookback_window(spark, folder):
    rows = [(1, 1, offset, offset % 11) for offset in range(365)] + [
        (1, 2, offset, 5) for offset in (10, 200)
    ]
    feature_table = LagFeatureTable(spark, folder)
    feature_table.build(make_sales_df(spark, rows))
    batches = [
        ([(2, 1, 360, 1)], [12], [12]),
        ([(1, 2, 340, 1)], [1, 7, 12], [12]),
        ([(1, 1, 100, 50), (1, 1, 364, 1)], [3, 4, 5, 11, 12], [4, 5, 12]),
    ]
    for batch_id, (batch_rows, *expected_months) in enumerate(batches):
        with periods_used(f"{folder}/features") as accessed_partitions:
            feature_table.refresh(batch_id, make_sales_df(spark, batch_rows))
        assert list(accessed_partitions) == [
            {f"2021-{month:02}" for month in months} for months in expected_months
        ]
        rows += batch_rows
    assert_rows_equal(
        feature_table.read(),
        add_history_features(
            aggregate_daily_units(make_sales_df(spark, rows), ITEM_KEY),
            UNITS,
            DATE,
            ITEM_KEY,
        ),
    )


def test_late_arriving_forecast_does_not_overwrite_newer_forecast(
    spark, odd_tables, folder
):
    oldest_df, middle_df, newest_df = split_by_arrival(
        load_table(spark, odd_tables, "forecast_log"), "issued_at"
    )
    forecasts = CurrentForecasts(spark, folder)
    for batch_id, batch_df in enumerate([newest_df, middle_df, oldest_df, oldest_df]):
        forecasts.apply(batch_id, batch_df)
    assert_matches_sql(forecasts.read(), updates_sql.LATEST_FORECAST_UPSERT, odd_tables)


def test_running_profile_merges_month_split_across_batches(
    spark, odd_tables, inventory, folder
):
    profile = RunningProfile(spark, folder, MEASURES, "received_at")
    batches = split_into_batches(inventory, 2)
    for batch_id in [1, 0, 1]:
        profile.apply(batch_id, batches[batch_id])
    assert_matches_sql(
        profile.read(), updates_sql.PROFILE_INCREMENTAL_MERGE, odd_tables
    )
