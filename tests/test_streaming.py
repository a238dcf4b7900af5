"""Test that each stream produces exact results with out-of-order input and a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans import files_sql, serving_sql, updates_sql
from shelfcast.sources.archive import RECORD_SEPARATOR
from shelfcast.sources.tables import load_table
from shelfcast.streaming.inventory import (
    DailyTotalsWithCutOff,
    CsvDailyTotals,
    ForecastScores,
    ItemLagState,
)
from shelfcast.streaming.requests import HourlyRequestCounts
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


def run_with_failure_and_restart(stream, input_df, failing_table):
    first_df, second_df = split_into_batches(input_df, 2)
    input_dir = f"{stream.folder}/inbox"
    stream.deliver(first_df, input_dir)
    stream.start(input_dir).awaitTermination()
    stream.deliver(second_df, input_dir)
    with fail_before_commit(failing_table), pytest.raises(
        StreamingQueryException, match="stopped before the commit"
    ):
        stream.start(input_dir).awaitTermination()
    stream.start(input_dir).awaitTermination()
    return stream.read()


def test_csv_totals_and_quarantine_recover_after_failure(spark, odd_tables, folder):
    stream = CsvDailyTotals(spark, folder, RECORD_SEPARATOR)
    totals_df = run_with_failure_and_restart(
        stream, load_table(spark, odd_tables, "inventory_lines"), "quarantine"
    )
    assert_matches_sql(totals_df, updates_sql.STREAM_CSV_DAILY_TOTALS, odd_tables)
    quarantine_sql = (
        f"SELECT line_text, reason FROM ({files_sql.INVENTORY_CSV_QUARANTINE})"
    )
    assert_matches_sql(
        stream.quarantine.read().select("line_text", "reason"),
        quarantine_sql,
        odd_tables,
    )


def test_daily_totals_with_cutoff_and_late_rows_recover_after_failure(
    spark, odd_tables, folder
):
    stream = DailyTotalsWithCutOff(spark, folder)
    totals_df = run_with_failure_and_restart(
        stream, load_table(spark, odd_tables, "store_inventory"), "late_rows"
    )
    assert_matches_sql(totals_df, updates_sql.STREAM_CLOSED_DAYS, odd_tables)
    late_rows_sql = "SELECT * FROM store_inventory WHERE store_id IS NOT NULL AND received_at::DATE - sale_date > 7"
    assert_matches_sql(stream.late_rows.read(), late_rows_sql, odd_tables)


def test_item_lag_state_recovers_after_failure(spark, odd_tables, folder):
    lags_df = run_with_failure_and_restart(
        ItemLagState(spark, folder),
        load_table(spark, odd_tables, "store_inventory"),
        "items",
    )
    assert_matches_sql(lags_df, updates_sql.STREAM_ITEM_LAG_STATE, odd_tables)


def test_forecast_scores_recover_after_failure(spark, odd_tables, folder):
    stream = ForecastScores(
        spark, folder, load_table(spark, odd_tables, "forecast_log")
    )
    scores_df = run_with_failure_and_restart(
        stream, load_table(spark, odd_tables, "store_inventory"), "scores"
    )
    assert_matches_sql(scores_df, updates_sql.STREAM_FORECAST_KPIS, odd_tables)


def test_requests_are_deduplicated_across_batches(spark, odd_tables, folder):
    hourly_counts_df = run_with_failure_and_restart(
        HourlyRequestCounts(spark, folder),
        load_table(spark, odd_tables, "score_requests"),
        "seen",
    )
    assert_matches_sql(
        hourly_counts_df, serving_sql.STREAM_REQUEST_ERRORS_HOURLY, odd_tables
    )


def test_processing_time_trigger_ingests_new_files(spark, odd_tables, tmp_path):
    stream = ItemLagState(spark, str(tmp_path / "state"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = stream.start(str(input_dir), interval="100 milliseconds")
    try:
        for batch_df in split_into_batches(
            load_table(spark, odd_tables, "store_inventory"), 2
        ):
            stream.deliver(batch_df, str(input_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(stream.read(), updates_sql.STREAM_ITEM_LAG_STATE, odd_tables)


def test_csv_totals_are_empty_before_the_first_file(spark, odd_tables, folder):
    empty_df = load_table(spark, odd_tables, "inventory_lines").limit(0)
    expected_sql = f"{updates_sql.STREAM_CSV_DAILY_TOTALS} LIMIT 0"
    assert_matches_sql(
        CsvDailyTotals(spark, folder).replay([empty_df]), expected_sql, odd_tables
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, odd_tables, folder):
    stream = ItemLagState(spark, folder)
    stream.deliver(
        load_table(spark, odd_tables, "store_inventory").repartition(3),
        f"{folder}/inbox",
    )
    stream.start(f"{folder}/inbox", batch_bytes=1).awaitTermination()
    assert stream.items.last_batch() == "2"
    assert_matches_sql(stream.read(), updates_sql.STREAM_ITEM_LAG_STATE, odd_tables)


def test_single_item_update_accesses_one_lag_state_bucket(spark, folder):
    ItemLagState(spark, folder, buckets=5).apply(
        make_sales_df(spark, [(1, product, 0, 2) for product in range(100)]), 0
    )
    restarted_stream = ItemLagState(spark, folder, buckets=64)
    with periods_used(f"{folder}/items") as (buckets_read, buckets_written):
        restarted_stream.apply(make_sales_df(spark, [(1, 7, 0, 3)]), 1)
    assert len(buckets_read) == 1 and buckets_read == buckets_written
    assert_rows_equal(
        restarted_stream.read().groupBy("lag_1").count(), [(2, 99), (5, 1)]
    )


def test_single_day_update_accesses_only_partitions_of_affected_runs(spark, folder):
    schema = "run_id bigint, model string, store_id bigint, sale_date date, forecast double, status string"
    forecast_log_df = table(
        spark,
        schema,
        [(offset // 20, "forest", 1, day(offset), 10.0, "ok") for offset in range(200)],
    )
    stream = ForecastScores(spark, folder, forecast_log_df)
    stream.apply(make_sales_df(spark, [(1, 1, offset, 10) for offset in range(200)]), 0)
    with periods_used(f"{folder}/forecasts") as forecast_partitions, periods_used(
        f"{folder}/scores"
    ) as score_partitions:
        stream.apply(make_sales_df(spark, [(1, 2, 95, 10)]), 1)
    assert (forecast_partitions, score_partitions) == (
        ({"2021-03", "2021-04"}, set()),
        ({"2021-03"}, {"2021-03"}),
    )
    assert_rows_equal(
        stream.read().filter("rmse > 0"), [(4, "forest", 20, 5**0.5, 2.5)]
    )
