"""Aggregating by item and day barely reduces the row count, so the task count must scale with input size."""

import pytest

from shelfcast.plans.preparation import item_forward_fill
from shelfcast.sources import tables
from shelfcast.sources.storage import get_size_in_bytes
from tests.support import assert_rows_equal


@pytest.fixture
def session(spark, folder):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.minPartitionNum", 2)
    isolated_session.conf.set("spark.sql.files.openCostInBytes", 1)
    isolated_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    key_exprs = [
        "id % 10 store_id",
        "id DIV 10 % 10 product_id",
        "date_from_unix_date(int(id DIV 100)) sale_date",
    ]
    price_exprs = [
        "if(id % 3 = 0, id / 2, NULL) price",
        "if(id % 7 = 0, id / 4, NULL) competitor_pricing",
    ]
    isolated_session.range(2000, numPartitions=1).selectExpr(
        *key_exprs, *price_exprs
    ).write.parquet(f"{folder}/store_inventory.parquet")
    return isolated_session


@pytest.mark.parametrize("tasks", [15, 30])
def test_forward_fill_scales_partitions_with_table_size_without_changing_results(
    session, folder, monkeypatch, tasks
):
    original_conf = session.conf.getAll
    expected_df = item_forward_fill(session, folder)
    monkeypatch.setattr(
        tables, "STORED_BYTES_PER_TASK", get_size_in_bytes(session, folder) // tasks + 1
    )
    filled_df = item_forward_fill(session, folder)
    assert (
        tables.load_table_with_small_partitions(
            session, folder, "store_inventory"
        ).rdd.getNumPartitions()
        >= tasks
    )
    assert filled_df.rdd.getNumPartitions() == tasks
    assert_rows_equal(filled_df, expected_df)
    assert filled_df.sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert session.conf.getAll == original_conf


def test_small_table_reuses_caller_session(session, folder):
    assert (
        tables.load_table_with_small_partitions(
            session, folder, "store_inventory"
        ).sparkSession
        is session
    )
