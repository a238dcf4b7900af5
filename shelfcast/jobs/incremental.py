"""Tables maintained incrementally from batches of new and late-arriving rows, without rereading earlier raw data.

Updates are idempotent: each batch has an ID, and IDs that were already applied are skipped. After a
failure, all batches can safely be replayed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.functions.dates import month_label, month_start
from shelfcast.functions.values import name_at, round_units
from shelfcast.operators.daily import DailyRollup
from shelfcast.operators.features import (
    LAG_FEATURES,
    LOOKBACK_ROWS,
    add_history_features,
)
from shelfcast.operators.forecast_log import (
    get_latest_forecasts,
    filter_valid_forecasts,
)
from shelfcast.operators.sales import aggregate_daily_units
from shelfcast.operators.series import series_window
from shelfcast.operators.sketches import build_distinct_sketches, estimate_distinct
from shelfcast.operators.summaries import (
    merge_summaries,
    unpivot_numeric,
    compute_cumulative_summaries,
    sample_std,
    summary_aggregates,
)
from shelfcast.retail import (
    DATE,
    INVENTORY_FIELDS,
    ITEM_KEY,
    MEAN_INPUTS,
    PROMOTION,
    UNITS,
)
from shelfcast.sources.scratch import staged
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import (
    create_metadata_df,
    publish_table,
    load_published_table,
    to_ddl_schema,
)

# Default bucket count for a new per-item state table. Increase it for tables with many millions of items.
ITEM_BUCKETS = 16

_BUILD = "build"


def monthly_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return a table partitioned by month, so that a batch rewrites only the affected partitions."""
    return StoredTable(spark, folder, month_label(col(DATE)))


class DailyTable:
    """Incremental daily rollup of inventory rows by ``keys``, equivalent to a full recompute over all batches.

    Final means and modes cannot be updated incrementally, so each day also stores its partial aggregates.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = ()):
        self._spark = spark
        self._table = monthly_table(spark, folder)
        self._rollup = DailyRollup(UNITS, MEAN_INPUTS, [PROMOTION], DATE, keys)

    def apply(self, batch_id: int, inventory: DataFrame) -> None:
        """Upsert a batch, inserting new days and updating those with late-arriving rows."""
        self._table.merge(batch_id, self._tally(batch_id, inventory), self._combine)

    def _tally(self, batch_id: int, inventory: DataFrame) -> DataFrame:
        return self._rollup.tally(inventory).withColumn(
            "last_batch", lit(batch_id).cast("bigint")
        )

    def _combine(
        self, existing: DataFrame | None, partial_aggs: DataFrame
    ) -> DataFrame:
        rollup = self._rollup
        if existing is not None:
            partial_aggs = partial_aggs.unionByName(
                existing.select(*rollup.day, "last_batch", inline("tallies"))
            )
        last_batch = F.max("last_batch").alias("last_batch")
        agg_state = collect_list(struct(*rollup.modes, *rollup.additive)).alias(
            "tallies"
        )
        return rollup.settle(
            rollup.add_up(partial_aggs, last_batch), last_batch, agg_state
        )

    def read(self) -> DataFrame:
        """Return one row per series and day, with the highest contributing batch ID as ``last_batch``."""
        if self._table.exists():
            return self._table.read().drop("tallies")
        empty_df = create_metadata_df(self._spark, [], to_ddl_schema(INVENTORY_FIELDS))
        return self._combine(None, self._tally(0, empty_df)).drop("tallies")


class LagFeatureTable:
    """Daily units, lags and trailing mean per item, equivalent to a full rebuild from all batches.

    A small index table holds row counts per item and month. It identifies the months within the lookback window
    of a changed day, so a refresh reads only those partitions, regardless of history length or how late a row is.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = ITEM_BUCKETS):
        self._spark = spark
        self._folder = folder
        self._table = monthly_table(spark, f"{folder}/features")
        self._counts = StoredTable.bucketed(
            spark, f"{folder}/row_counts", ITEM_KEY, buckets
        )

    def build(self, inventory: DataFrame) -> None:
        """Run the initial load, unless the table already exists."""
        if not self._table.exists():
            self._table.append(
                _BUILD,
                add_history_features(
                    aggregate_daily_units(inventory, ITEM_KEY), UNITS, DATE, ITEM_KEY
                ),
            )
            self._count_last_batch()

    def refresh(self, batch_id: int, inventory: DataFrame) -> DataFrame:
        """Apply new and late-arriving rows, and return the feature rows that were ``inserted`` or ``updated``."""
        if self._table.has_batch(batch_id):
            return load_published_table(self._spark, self._change_log(batch_id))
        self._count_last_batch()
        incoming = staged(aggregate_daily_units(inventory, ITEM_KEY), "added-units")
        changes = publish_table(self._changes(incoming), self._change_log(batch_id))
        self._table.upsert(batch_id, changes.drop("change_type"), [*ITEM_KEY, DATE])
        return changes

    def _change_log(self, batch_id: int | str) -> str:
        return f"{self._folder}/changes/{batch_id}"

    def _count_last_batch(self) -> None:
        """Update the row counts from the last committed batch, so a failure cannot leave the tables out of sync."""
        batch_id = self._table.last_batch()
        if self._counts.has_batch(batch_id):
            return
        if batch_id == _BUILD:
            inserted = self.read()
        else:
            inserted = load_published_table(
                self._spark, self._change_log(batch_id)
            ).filter(col("change_type") == "inserted")
        self._counts.add(
            batch_id,
            inserted.groupBy(*ITEM_KEY, month_start(col(DATE)).alias("month")).count(),
            [*ITEM_KEY, "month"],
        )

    def _context(self, incoming: DataFrame) -> DataFrame:
        """Read each changed item's existing rows for the months within the lookback distance of a changed month."""
        join_keys = [*ITEM_KEY, "month"]
        month = month_start(col(DATE)).alias("month")
        changed_months = incoming.select(
            *ITEM_KEY, month, lit(True).alias("changed")
        ).distinct()
        counts = self._counts.read(self._counts.periods_of(incoming)).join(
            changed_months, list(ITEM_KEY), "left_semi"
        )
        months = counts.join(changed_months, join_keys, "full").fillna({"count": 0})
        for direction, order in (("after", asc("month")), ("before", desc("month"))):
            window = Window.partitionBy(*ITEM_KEY).orderBy(order)
            months = months.withColumn("so_far", F.sum("count").over(window))
            count_at_change = F.max(when(col("changed"), col("so_far"))).over(window)
            months = months.withColumn(
                direction,
                col("so_far") - col("count") - count_at_change < LOOKBACK_ROWS,
            )
        required_months = staged(
            months.filter("after OR before").select(*join_keys), "needed-months"
        )
        existing = self._table.read(
            self._table.periods_of(required_months.withColumnRenamed("month", DATE))
        )
        return existing.select("*", month).join(required_months, join_keys, "left_semi")

    def _changes(self, incoming: DataFrame) -> DataFrame:
        value_columns = [UNITS, *LAG_FEATURES]
        existing = self._context(incoming).select(
            *ITEM_KEY,
            DATE,
            UNITS,
            *[col(name).alias(f"old_{name}") for name in value_columns],
        )
        # A union aligns old and new values within the single shuffle that the window already requires.
        combined = existing.unionByName(
            incoming.withColumn("is_added", lit(True)), allowMissingColumns=True
        )
        passthrough_aggs = [
            F.max(name).alias(name)
            for name in combined.columns
            if name not in incoming.columns
        ]
        daily = (
            combined.repartition(*ITEM_KEY)
            .groupBy(*ITEM_KEY, DATE)
            .agg(F.sum(UNITS).alias(UNITS), *passthrough_aggs)
        )
        # Only rows with an incoming row in their lookback window can change, and only they have a complete window.
        is_affected = F.max("is_added").over(
            series_window(DATE, ITEM_KEY).rowsBetween(-LOOKBACK_ROWS, 0)
        )
        recomputed = add_history_features(daily, UNITS, DATE, ITEM_KEY).withColumn(
            "affected", is_affected
        )
        has_changed = greatest(
            *[~col(name).eqNullSafe(col(f"old_{name}")) for name in value_columns]
        )
        change_type = when(col(f"old_{UNITS}").isNull(), "inserted").otherwise(
            "updated"
        )
        return recomputed.filter(col("affected") & has_changed).select(
            *ITEM_KEY, DATE, change_type.alias("change_type"), *value_columns
        )

    def read(self) -> DataFrame:
        """Return the current feature rows."""
        return self._table.read()


class CurrentForecasts:
    """The latest valid forecast per store, model and day, even when log rows arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = monthly_table(spark, folder)

    def apply(self, batch_id: int, forecast_log: DataFrame) -> None:
        """Upsert forecast log rows. Failed or older forecasts never overwrite existing ones."""
        self._table.merge(
            batch_id,
            get_latest_forecasts(filter_valid_forecasts(forecast_log)),
            self._combine,
        )

    @staticmethod
    def _combine(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        latest = (
            incoming
            if existing is None
            else get_latest_forecasts(
                incoming.unionByName(existing.drop("forecast_units"))
            )
        )
        return latest.withColumn("forecast_units", round_units(col("forecast")))

    def read(self) -> DataFrame:
        """Return the current forecasts, including their values rounded to whole units."""
        return self._table.read()


class RunningProfile:
    """Incremental profile of a table's numeric columns, backed by summaries per batch and arrival month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        arrival_column: str,
    ):
        self._table = StoredTable(spark, folder)
        self._columns = columns
        self._arrival = arrival_column

    def apply(self, batch_id: int | str, df: DataFrame) -> None:
        """Summarise a batch in a single pass, even if it spans several arrival months."""
        with_month = df.withColumn("load_month", month_start(col(self._arrival)))
        unpivoted = unpivot_numeric(with_month, self._columns, ["load_month"])
        summaries = unpivoted.groupBy("load_month", "column_index").agg(
            *summary_aggregates()
        )
        named_summaries = summaries.withColumn(
            "column_name", name_at(self._columns, col("column_index"))
        )
        self._table.append(batch_id, named_summaries.drop("column_index"))

    def read(self) -> DataFrame:
        """Return cumulative statistics per column, up to and including each ``load_month``."""
        monthly = merge_summaries(self._table.read(), ["load_month", "column_name"])
        cumulative = compute_cumulative_summaries(
            monthly, "load_month", ["column_name"]
        ).withColumn("std", sample_std())
        return cumulative.select(
            "load_month",
            "column_name",
            "n",
            "n_missing",
            "mean",
            "std",
            "min_value",
            "max_value",
        )


class RunningDistinctCounts:
    """Incremental approximate distinct counts, backed by a sketch per batch, month and column."""

    def __init__(self, spark: SparkSession, folder: str, arrival_column: str):
        self._table = StoredTable(spark, folder)
        self._arrival = arrival_column

    def apply(self, batch_id: int | str, df: DataFrame) -> None:
        """Build and store sketches for every column of a batch in a single pass."""
        with_month = df.withColumn("load_month", month_start(col(self._arrival)))
        self._table.append(
            batch_id, build_distinct_sketches(with_month, df.columns, ["load_month"])
        )

    def read(self) -> DataFrame:
        """Return approximate distinct counts per column and ``load_period`` (a month or ``all``)."""
        periods = explode(array(month_label(col("load_month")), lit("all")))
        return estimate_distinct(
            self._table.read().withColumn("load_period", periods), ["load_period"]
        )
