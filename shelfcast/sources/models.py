"""Random forest persistence. The pipeline stores the feature order, so scoring needs only the model folder."""

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct

from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.storage import create_text
from shelfcast.sources.versions import (
    NothingPublishedError,
    get_published_path,
    publishing,
)


class ModelUnavailableError(RuntimeError):
    """Raised when no complete model can be loaded, so scoring must not proceed."""


def write_model(model: PipelineModel, version_path: str) -> None:
    """Write a model into the version being published, at the path that ``load_model`` expects."""
    model.save(f"{version_path}/model")


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Deploy a model atomically, replacing the folder's previous model only after the write completes."""
    with publishing(spark, folder) as path:
        write_model(model, path)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model deployed to a folder or published with a job's outputs."""
    try:
        return PipelineModel.load(f"{get_published_path(spark, folder)}/model")
    except (
        NothingPublishedError,
        Py4JJavaError,
        PySparkException,
        ValueError,
    ) as error:
        raise ModelUnavailableError(f"No usable model in {folder}") from error


def build_forest_from_nodes(
    nodes_df: DataFrame, regressor: RandomForestRegressor, n_features: int
) -> RandomForestRegressionModel:
    """Build an MLlib model by writing trees trained with the params of ``regressor`` in its format and loading them.

    Node IDs start at 0 in each ``tree``, parents first. Each ``node`` has a bootstrap sample count (``draws``) and
    a label ``mean``. A null ``left`` marks a leaf. Other nodes split with a ``gain``: rows whose ``feature`` is
    at most ``threshold`` go to child ``left``, and the rest to ``left + 1``.
    """
    spark = nodes_df.sparkSession
    folder = create_scratch_folder(spark, "forest")

    def build_metadata_json(
        class_name: str, params: dict, **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": regressor.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    forest_metadata = build_metadata_json(
        "RandomForestRegressionModel",
        params,
        numFeatures=n_features,
        numTrees=params["numTrees"],
    )
    create_text(spark, f"{folder}/metadata", "part-00000", forest_metadata)
    tree_metadata = build_metadata_json(
        "DecisionTreeRegressionModel",
        {name: params[name] for name in ("maxDepth", "maxBins")},
    )
    spark.range(params["numTrees"], numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(tree_metadata).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{folder}/treesMetadata")

    left_child = col("left").cast("int")
    nan = lit(float("nan"))
    split = struct(
        col("feature").cast("int").alias("featureIndex"),
        array("threshold").alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    # Node impurity (variance) is left as NaN because neither predictions nor feature importances use it.
    node_data = struct(
        col("node").cast("int").alias("id"),
        col("mean").alias("prediction"),
        nan.alias("impurity"),
        array("draws", col("draws") * col("mean"), nan).alias("impurityStats"),
        col("draws").cast("bigint").alias("rawCount"),
        "gain",
        coalesce(left_child, lit(-1)).alias("leftChild"),
        coalesce(left_child + 1, lit(-1)).alias("rightChild"),
        split.alias("split"),
    )
    nodes_df.select(
        col("tree").cast("int").alias("treeID"), node_data.alias("nodeData")
    ).write.parquet(f"{folder}/data")
    return RandomForestRegressionModel.load(folder)
