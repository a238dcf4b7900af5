"""File ingestion and export: CSV feeds, table exports, forecast comparisons and saved charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from shelfcast.execution import ensure_min_partitions
from shelfcast.functions.values import named
from shelfcast.jobs.delivery import write_chart_series, write_comparison_csv
from shelfcast.jobs.ingest import (
    ingest_inventory,
    load_records,
    parse_inventory,
    split_valid_and_rejected,
)
from shelfcast.jobs.review import review_charts
from shelfcast.operators.forecast_log import RUN_KEY, build_run_comparisons
from shelfcast.operators.inference import TYPE_LABELS, label_types
from shelfcast.operators.sales import aggregate_daily_units
from shelfcast.retail import DATE, MANIFEST_FIELDS, STORE_KEY
from shelfcast.sources.archive import RECORD_SEPARATOR, restore_lines
from shelfcast.sources.charts import extract_figure_points
from shelfcast.sources.csv_documents import infer_document_types, parse_documents
from shelfcast.sources.csv_files import reload_csv, write_csv
from shelfcast.sources.csv_records import (
    split_documents_into_records,
    parse_with_inferred_schema,
)
from shelfcast.sources.named_files import write_files
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.storage import qualify_path
from shelfcast.sources.tables import load_table, publish_table
from shelfcast.sources.versions import publishing

CELL_SCHEMA = "struct<column_name: string, data_type: string, number_value: double, text_value: string>"


def inventory_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and ingest the archived inventory files, and return the typed output table."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    restore_lines(
        load_table(spark, data_dir, "inventory_lines"), f"{scratch_dir}/files"
    )
    return ingest_inventory(
        spark, f"{scratch_dir}/files", f"{scratch_dir}/inventory", RECORD_SEPARATOR
    ).accepted


def inventory_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archived inventory lines with their source location and rejection reason."""
    rejected_df = split_valid_and_rejected(
        parse_inventory(
            ensure_min_partitions(load_table(spark, data_dir, "inventory_lines"))
        )
    ).rejected
    report_df = rejected_df.select(
        "line_id", "file_name", "line_no", "reason", "bad_fields", "line_text"
    )
    return publish_table(report_df, create_scratch_folder(spark, "quarantine"))


def manifest_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all passenger manifests into a single typed table."""
    files_df = ensure_min_partitions(load_table(spark, data_dir, "manifest_files"))
    return parse_documents(files_df, "content", MANIFEST_FIELDS, ["file_id"])


def _load_manifest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_documents_into_records(
        ensure_min_partitions(load_table(spark, data_dir, "manifest_files")),
        "file_id",
        "content",
    )


def manifest_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifests with an inferred schema, returning typed fields or, if rejected, the raw text and reason."""
    metadata_columns = ["file", "position", "reason", "text"]
    parsed = parse_with_inferred_schema(
        _load_manifest_records(spark, data_dir), reserved=metadata_columns
    )
    return parsed.records.filter(~col("is_header")).select(
        *metadata_columns, "fields.*"
    )


def csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on the passenger manifests and unpivot the published table to one row per cell."""
    load_result = load_records(
        _load_manifest_records(spark, data_dir), create_scratch_folder(spark, "loaded")
    )
    dtypes, cells = dict(load_result.table.dtypes), []
    for name, header in load_result.headings.items():
        number_value, text_value = (
            (lit(None), named(name))
            if dtypes[name] == "string"
            else (named(name), lit(None))
        )
        cell = struct(
            lit(header), lit(TYPE_LABELS[dtypes[name]]), number_value, text_value
        )
        cells.append(cell.cast(CELL_SCHEMA))
    return load_result.table.select(
        col("source_file").alias("file_id"),
        col("source_record").cast("bigint").alias("record_no"),
        inline(array(*cells).cast(f"array<{CELL_SCHEMA}>")),
    )


def manifest_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each passenger manifest to expose schema mismatches between files."""
    return label_types(
        infer_document_types(
            ensure_min_partitions(load_table(spark, data_dir, "manifest_files")),
            "content",
            ["file_id"],
        )
    )


def passenger_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the passengers table as CSV and return the reloaded output."""
    passengers_df = load_table(spark, data_dir, "passengers")
    with publishing(spark, create_scratch_folder(spark, "passenger-export")) as path:
        write_csv(passengers_df, path)
        return reload_csv(spark, path, passengers_df.schema)


def _load_run_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    actuals_df = aggregate_daily_units(
        load_table(spark, data_dir, "store_inventory"), STORE_KEY
    )
    return build_run_comparisons(
        load_table(spark, data_dir, "forecast_log"), actuals_df
    )


def comparison_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's actuals and forecasts side by side as CSV and return the reloaded output."""
    with publishing(spark, create_scratch_folder(spark, "comparisons")) as path:
        return write_comparison_csv(_load_run_comparisons(spark, data_dir), path)


def chart_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's actuals and forecasts as JSON chart series and return the reloaded output."""
    with publishing(spark, create_scratch_folder(spark, "charts")) as path:
        return write_chart_series(_load_run_comparisons(spark, data_dir), path, RUN_KEY)


def chart_json_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data points from all saved charts, with one status row per missing, malformed or empty chart."""
    points_df = extract_figure_points(
        ensure_min_partitions(load_table(spark, data_dir, "chart_files")),
        "content",
        ["chart_id"],
    )
    return points_df.withColumnsRenamed({"x": DATE, "y": "units"})


def saved_chart_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived chart files, load them by path, and evaluate each series against the actuals."""
    charts_dir = qualify_path(spark, create_scratch_folder(spark, "saved-charts"))
    path = concat(lit(f"{charts_dir}/"), col("chart_id").cast("string"), lit(".json"))
    charts_df = ensure_min_partitions(
        load_table(spark, data_dir, "chart_files")
    ).withColumn("path", path)
    write_files(charts_df, "path", "content")
    return review_charts(charts_df.select("chart_id", "path"), keys=["chart_id"])
