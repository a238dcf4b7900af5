"""Command line for the batch and streaming jobs."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import sum_or_zero
from shelfcast.jobs.forecast import (
    backtest_stores,
    forecast_from_csv,
    forecast_from_exports,
    forecast_items,
    forecast_next_day,
    forecast_total,
)
from shelfcast.jobs.ingest import ingest_inventory, load_csv_folder
from shelfcast.jobs.prepare import prepare_features, prepare_from_exports
from shelfcast.jobs.profile import ChartConfig, profile_csv_folder
from shelfcast.jobs.review import review_paths
from shelfcast.jobs.score import score_batch
from shelfcast.jobs.validation import (
    compare_inputs,
    cross_validate_stores,
    validate_item_forest,
)
from shelfcast.operators.forest import ForestSettings, get_feature_importances
from shelfcast.session import build_session
from shelfcast.sources.csv_records import CsvOptions
from shelfcast.sources.models import load_model
from shelfcast.sources.tables import load_published_table
from shelfcast.sources.versions import get_published_path, list_superseded_paths
from shelfcast.streaming.inventory import (
    DailyTotalsWithCutOff,
    CsvDailyTotals,
    ForecastScores,
    ItemLagState,
)
from shelfcast.streaming.requests import HourlyRequestCounts, RequestScorer
from shelfcast.streaming.runner import BYTES_PER_BATCH, FolderStream

Handler = Callable[[SparkSession, argparse.Namespace], None]

STREAMS = {
    "csv-totals": CsvDailyTotals,
    "closed-days": DailyTotalsWithCutOff,
    "item-lags": ItemLagState,
    "request-counts": HourlyRequestCounts,
}
STUDIES = {
    "item-holdout": validate_item_forest,
    "rolling-origin": cross_validate_stores,
    "inputs": compare_inputs,
}


def _forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.depth, args.seed, args.bins)


def _csv_options(args: argparse.Namespace) -> CsvOptions:
    return CsvOptions(args.missing, getattr(args, "date_patterns", ()))


def _print_counts(report: DataFrame) -> None:
    n_accepted, n_rejected = report.agg(
        sum_or_zero(report["n_accepted"]), sum_or_zero(report["n_rejected"])
    ).first()
    print(f"{n_accepted} records accepted, {n_rejected} rejected")


def _show_table(df: DataFrame, *sort_cols: str) -> None:
    df.orderBy(*sort_cols).show(df.count(), truncate=False)


def _run_stream(stream: FolderStream, args: argparse.Namespace) -> None:
    stream.start(args.input, args.every, args.batch_bytes).awaitTermination()


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a folder of CSV files."""
    charts = (
        ChartConfig(*args.charts, {name: int(n_rows) for name, n_rows in args.scatter})
        if args.charts
        else None
    )
    report = profile_csv_folder(
        spark, args.input, args.output, charts, _csv_options(args), not args.split
    )
    _print_counts(report["files"])
    if "columns" in report:
        _show_table(report["columns"], "column_no")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files with any schema into a typed table, a quarantine table and a per-file report."""
    _print_counts(
        load_csv_folder(
            spark, args.input, args.output, _csv_options(args), not args.split
        ).report
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the chain's daily feature table with encoded weather."""
    if args.format == "export":
        prepare_from_exports(spark, args.input, args.output, _csv_options(args))
        _print_counts(load_published_table(spark, args.output, "report"))
    else:
        prepare_features(spark.read.parquet(args.input), args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load inventory CSV files into a typed table and a quarantine table."""
    result = ingest_inventory(spark, args.input, args.output)
    print(
        f"{result.accepted.count()} lines accepted, {result.rejected.count()} rejected"
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest both models on the chain's daily units and deploy the random forest."""
    if args.format == "feed":
        outputs = forecast_from_csv(
            spark, args.input, args.output, _forest_settings(args)
        )
    elif args.format == "export":
        outputs = forecast_from_exports(
            spark, args.input, args.output, _forest_settings(args), _csv_options(args)
        )
        _print_counts(load_published_table(spark, args.output, "report"))
    else:
        outputs = forecast_total(
            spark.read.parquet(args.input), args.output, _forest_settings(args)
        )
    outputs.metrics.show()


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest both models for every store in a Parquet inventory table."""
    backtest_stores(spark.read.parquet(args.input), args.output, _forest_settings(args))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate a pooled random forest on held-out rows of a Parquet inventory table."""
    STUDIES[args.study](
        spark.read.parquet(args.input), args.output, _forest_settings(args)
    )
    load_published_table(spark, args.output, "metrics").show()


def _forecast_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a seasonal ARIMA per item in a Parquet inventory table and forecast 30 days."""
    forecast_items(spark.read.parquet(args.input), args.output).groupBy(
        "status", "converged"
    ).count().show()


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the feature importances of a deployed random forest."""
    _show_table(get_feature_importances(spark, load_model(spark, args.model)), "place")


def _review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load saved figures and print each series' errors against the figure's actual sales."""
    _show_table(review_paths(spark, *args.paths), "path", "series_no")


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refit on a Parquet inventory table and publish each store's next-day forecast."""
    forecast_next_day(
        spark.read.parquet(args.input), args.output, _forest_settings(args)
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet table of requests with a deployed random forest."""
    score_batch(args.model, spark.read.parquet(args.input), args.output).groupBy(
        "status"
    ).count().show()


def _score_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score requests as their Parquet files arrive."""
    _run_stream(RequestScorer(spark, args.output, args.model), args)


def _track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the accuracy metrics of logged forecasts as inventory files arrive."""
    _run_stream(ForecastScores(spark, args.output, spark.read.parquet(args.log)), args)


def _run_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored table as files arrive."""
    _run_stream(STREAMS[args.table](spark, args.output), args)


def _print_current_path(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the path of a batch job's current outputs."""
    print(get_published_path(spark, args.output))


def _print_superseded_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths that a result or stored table no longer uses."""
    for path in list_superseded_paths(spark, args.output):
        print(path)


def _parser() -> argparse.ArgumentParser:
    folders, forest, model, stream, csv, dates, split = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    folders.add_argument("input", help="folder to read")
    folders.add_argument("output", help="folder to write")
    for name, default in vars(ForestSettings()).items():
        forest.add_argument(
            f"--{name}",
            type=int,
            default=default,
            help="forest setting (default: %(default)s)",
        )
    model.add_argument(
        "--model", required=True, help="folder to which a forest was deployed"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; otherwise stop when done",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="bytes of files per micro-batch",
    )
    csv.add_argument(
        "--missing",
        nargs="*",
        default=CsvOptions().missing,
        help="the spellings of a missing value",
    )
    dates.add_argument(
        "--date-patterns",
        nargs="*",
        default=CsvOptions().date_patterns,
        help="such as dd.MM.yyyy",
    )
    split.add_argument(
        "--split",
        action="store_true",
        help="split large files over tasks; no field may span lines",
    )

    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(handler=handler)
        return command

    profile = add_command("profile", _profile, folders, csv, split)
    profile.add_argument(
        "--charts",
        nargs=2,
        metavar=("OUTCOME", "BY"),
        help="add the data of charts on two columns",
    )
    profile.add_argument(
        "--scatter",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "ROWS"),
        help="plot against OUTCOME",
    )
    add_command("load", _load, folders, csv, split)
    add_command("ingest", _ingest, folders)
    add_command("prepare", _prepare, folders, csv, dates).add_argument(
        "--format",
        choices=["export", "parquet"],
        default="export",
        help="CSV exports (default) or Parquet",
    )
    add_command("forecast", _forecast, folders, forest, csv, dates).add_argument(
        "--format",
        choices=["feed", "export", "parquet"],
        default="feed",
        help="inventory CSV feeds (default), CSV exports that are read by their headings, or Parquet",
    )
    add_command("backtest", _backtest, folders, forest)
    add_command("validate", _validate, folders, forest).add_argument(
        "--study", required=True, choices=STUDIES
    )
    add_command("forecast-items", _forecast_items, folders)
    add_command("explain", _explain, model)
    add_command("review", _review).add_argument(
        "paths", nargs="+", help="JSON figure files"
    )
    add_command("nightly", _nightly, folders, forest)
    add_command("score", _score, folders, model)
    add_command("score-stream", _score_stream, folders, model, stream)
    add_command("track", _track, folders, stream).add_argument(
        "--log", required=True, help="Parquet table of issued forecasts"
    )
    add_command("follow", _run_incremental, folders, stream).add_argument(
        "--table", required=True, choices=STREAMS
    )
    add_command("current", _print_current_path).add_argument(
        "output", help="a batch job's output folder"
    )
    add_command("superseded", _print_superseded_paths).add_argument(
        "output", help="a folder that holds versions and commits"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _parser().parse_args(argv)
    args.handler(build_session(), args)
