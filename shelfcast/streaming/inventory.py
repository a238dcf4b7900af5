"""Streaming jobs that process incoming inventory records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    current_date,
    datediff,
    explode,
    get,
    map_entries,
    map_from_entries,
    map_zip_with,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shelfcast.execution import cached
from shelfcast.functions.dates import month_label, month_start
from shelfcast.functions.values import all_not_null, array_mean, sum_or_zero
from shelfcast.jobs.incremental import ITEM_BUCKETS, DailyTable, monthly_table
from shelfcast.jobs.ingest import parse_inventory, split_valid_and_rejected
from shelfcast.operators.evaluation import compute_error_metrics
from shelfcast.operators.features import (
    LAGS,
    LOOKBACK_ROWS,
    TRAILING_MEAN,
    TRAILING_ROWS,
)
from shelfcast.operators.forecast_log import filter_valid_forecasts
from shelfcast.operators.sales import aggregate_daily_units
from shelfcast.retail import DATE, INVENTORY_FIELDS, ITEM_KEY, STORE_KEY, UNITS
from shelfcast.sources.archive import restore_lines
from shelfcast.sources.csv_lines import read_lines
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import to_ddl_schema
from shelfcast.streaming.runner import MergingStream

# Allowed lateness: a store's daily total closes this many days after the event date.
CUT_OFF_DAYS = 7


class CsvDailyTotals(MergingStream):
    """Maintains chain-wide daily totals from incoming inventory CSV files and quarantines invalid lines.

    Records are delimited by ``separator``, which defaults to LF or CRLF.
    """

    def __init__(self, spark: SparkSession, folder: str, separator: str | None = None):
        super().__init__(spark, folder)
        self._separator = separator
        self.daily = DailyTable(spark, f"{folder}/daily")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", col("rejected_on"))

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return parse_inventory(read_lines(reader, input_dir, self._separator))

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        restore_lines(df, input_dir, self._separator or "\r\n")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            ingest_result = split_valid_and_rejected(batch_df)
            self.daily.apply(batch_id, ingest_result.accepted)
            self.quarantine.append(
                batch_id,
                ingest_result.rejected.withColumn("rejected_on", current_date()),
            )

    def read(self) -> DataFrame:
        return self.daily.read().drop("last_batch")


class DailyTotalsWithCutOff(MergingStream):
    """Aggregates daily totals per store up to the cut-off, counting and storing late-arriving rows separately.

    Lateness is based on each row's ``received_at`` timestamp, so results do not depend on processing order.
    """

    schema = to_ddl_schema(
        {"row_id": "bigint", **INVENTORY_FIELDS, "received_at": "timestamp_ntz"}
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = monthly_table(spark, f"{folder}/totals")
        self.late_rows = monthly_table(spark, f"{folder}/late_rows")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        store_day_key = [*STORE_KEY, DATE]
        valid_df = batch_df.filter(all_not_null(store_day_key))
        is_late = datediff(col("received_at").cast("date"), DATE) > CUT_OFF_DAYS
        totals_df = valid_df.groupBy(*store_day_key).agg(
            count_if(~is_late).alias("n_rows"),
            sum_or_zero(when(~is_late, col(UNITS))).alias(UNITS),
            count_if(is_late).alias("late_rows"),
            sum_or_zero(when(is_late, col(UNITS))).alias("late_units"),
        )
        self.totals.add(batch_id, totals_df, store_day_key)
        self.late_rows.append(batch_id, valid_df.filter(is_late))

    def read(self) -> DataFrame:
        return self.totals.read()


def _latest_days(daily_totals: Column) -> Column:
    return F.slice(sort_array(daily_totals, asc=False), 1, LOOKBACK_ROWS)


class ItemLagState(MergingStream):
    """Maintains the lag and trailing mean features for each item's next day.

    An item's state holds its latest daily totals, up to the longest lag. An evicted date can never
    re-enter that window, so this bounded state stays exact even for out-of-order rows. Each batch
    recomputes only its own items, and reads and rewrites only the buckets that contain them.
    """

    schema = to_ddl_schema(
        {name: INVENTORY_FIELDS[name] for name in (*ITEM_KEY, DATE, UNITS)}
    )

    def __init__(self, spark: SparkSession, folder: str, buckets: int = ITEM_BUCKETS):
        super().__init__(spark, folder)
        self.items = StoredTable.bucketed(spark, f"{folder}/items", ITEM_KEY, buckets)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        recent_totals = _latest_days(collect_list(struct(DATE, UNITS))).alias("recent")
        self.items.merge(
            batch_id,
            aggregate_daily_units(batch_df, ITEM_KEY)
            .groupBy(*ITEM_KEY)
            .agg(recent_totals),
            self._combine,
        )

    @staticmethod
    def _combine(existing_df: DataFrame | None, items_df: DataFrame) -> DataFrame:
        if existing_df is not None:
            joined_df = items_df.join(
                existing_df.select(*ITEM_KEY, col("recent").alias("before")),
                list(ITEM_KEY),
                "full",
            )
            units_by_date = map_zip_with(
                map_from_entries("before"),
                map_from_entries("recent"),
                lambda _, old, new: coalesce(old + new, old, new),
            )
            merged_totals = _latest_days(
                map_entries(units_by_date).cast(
                    f"array<struct<{DATE}: date, {UNITS}: bigint>>"
                )
            )
            items_df = joined_df.withColumn(
                "recent", coalesce(merged_totals, "before", "recent")
            )
        units = col("recent")[UNITS]
        return items_df.select(
            *ITEM_KEY,
            col("recent")[0][DATE].alias("last_date"),
            *[get(units, lag - 1).alias(f"lag_{lag}") for lag in LAGS],
            when(
                size(units) >= TRAILING_ROWS,
                array_mean(F.slice(units, 1, TRAILING_ROWS)),
            ).alias(TRAILING_MEAN),
            "recent",
        )

    def read(self) -> DataFrame:
        return self.items.read().drop("recent")


class ForecastScores(MergingStream):
    """Maintains the RMSE and MAPE of each logged forecast run as actuals arrive.

    Each batch updates the daily actuals, then recomputes the metrics of runs that cover a changed day.
    Subtracting a day's previous error from a running sum instead would leave floating-point error, which
    is large after a day whose actual was 0.

    The forecast log is read once, on the first batch, and partitioned by month. Scores are partitioned by
    their run's start month, so a batch reads and rewrites only the partitions of the affected runs.
    """

    schema = to_ddl_schema(
        {name: INVENTORY_FIELDS[name] for name in (*STORE_KEY, DATE, UNITS)}
    )

    def __init__(self, spark: SparkSession, folder: str, log: DataFrame):
        super().__init__(spark, folder)
        self._log = log
        self.forecasts = monthly_table(spark, f"{folder}/forecasts")
        self.actuals = monthly_table(spark, f"{folder}/actuals")
        self.scores = StoredTable(
            spark, f"{folder}/scores", month_label(array_min("run_months"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        store_day_key = [*STORE_KEY, DATE]
        run_key = ["run_id", "model"]
        forecasts_df = (
            filter_valid_forecasts(self._log)
            .select(*run_key, *store_day_key, "forecast")
            .distinct()
        )
        run_months = collect_set(month_start(col(DATE))).over(
            Window.partitionBy(*run_key)
        )
        self.forecasts.append("log", forecasts_df.withColumn("run_months", run_months))

        changed_days_df = checkpointed(aggregate_daily_units(batch_df, STORE_KEY))
        self.actuals.add(batch_id, changed_days_df, store_day_key)
        candidates_df = self.forecasts.read(self.forecasts.periods_of(changed_days_df))
        changed_runs_df = checkpointed(
            candidates_df.join(changed_days_df, store_day_key, "left_semi")
            .select(*run_key, "run_months")
            .distinct()
        )
        months = self.forecasts.periods_of(
            changed_runs_df.select(explode("run_months").alias(DATE))
        )
        evaluation_df = (
            self.forecasts.read(months)
            .join(changed_runs_df, run_key, "left_semi")
            .join(self.actuals.read(months), store_day_key)
        )
        scores_df = compute_error_metrics(
            evaluation_df, UNITS, "forecast", [*run_key, "run_months"]
        )
        self.scores.upsert(
            batch_id,
            scores_df.select(*run_key, "n", "rmse", "mape", "run_months"),
            run_key,
        )

    def read(self) -> DataFrame:
        return self.scores.read().drop("run_months")
