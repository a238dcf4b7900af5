"""Feature preparation job: build and publish the encoded chain-level feature table from sales rows or exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import named
from shelfcast.jobs.ingest import ingest_exports
from shelfcast.operators.daily import build_daily_table
from shelfcast.operators.encoding import one_hot_encode, get_sorted_categories
from shelfcast.operators.features import build_feature_table
from shelfcast.retail import DATE, FEATURES, MEAN_INPUTS, PROMOTION, UNITS, WEATHER
from shelfcast.sources.csv_files import read_file_records
from shelfcast.sources.csv_records import CsvOptions
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.tables import write_table
from shelfcast.sources.versions import publishing


class PrepareOutputs(NamedTuple):
    """The published ``features`` and a mapping from each indicator column to its weather category."""

    features: DataFrame
    indicators: dict[str, str]


def _write_features(inventory: DataFrame, path: str) -> PrepareOutputs:
    daily = checkpointed(
        build_daily_table(inventory, UNITS, MEAN_INPUTS, [WEATHER, PROMOTION], DATE)
    )
    categories = get_sorted_categories(daily, WEATHER)
    encoded = one_hot_encode(daily, WEATHER, categories)
    indicators = [name for name in encoded.columns if name not in daily.columns]
    features = build_feature_table(encoded, UNITS, DATE).select(
        DATE, UNITS, *FEATURES, *map(named, indicators)
    )
    return PrepareOutputs(
        write_table(features, f"{path}/features"),
        dict(zip(indicators, categories[1:], strict=True)),
    )


def prepare_features(inventory: DataFrame, output_folder: str) -> PrepareOutputs:
    """Publish daily chain-level ``features``, one-hot encoding weather and dropping the first category."""
    with publishing(inventory.sparkSession, output_folder) as path:
        return _write_features(inventory, path)


def prepare_from_records(
    records: DataFrame, output_folder: str, options: CsvOptions = CsvOptions()
) -> PrepareOutputs:
    """Like ``prepare_features``, but for sales export records. Also publishes their ``quarantine`` and ``report``."""
    with publishing(records.sparkSession, output_folder) as path:
        return _write_features(ingest_exports(records, path, options), path)


def prepare_from_exports(
    spark: SparkSession,
    path: str,
    output_folder: str,
    options: CsvOptions = CsvOptions(),
) -> PrepareOutputs:
    """Run ``prepare_from_records`` on a CSV file or folder with one record per line."""
    return prepare_from_records(
        read_file_records(spark, path, multi_line=False), output_folder, options
    )
