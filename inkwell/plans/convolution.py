"""Per-image feature queries and the projection / convolution feature jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.kernels import FILTER_BANK, Kernel, block_convolution as block_conv_column, filter_image, kernel
from inkwell.functions.projection import with_projection_features
from inkwell.operators.stages import ArrayAssembler, BlockConvolution, KernelComponents
from inkwell.plans.common import PIXELS, SIDE, samples, square_samples, training
from inkwell.session import materialize, persisted, run_dir
from inkwell.functions.features_sql import block_convolution_sql, filter_sql, projection_sql, scaled_concat_sql
from inkwell.sources.samples_sql import KEPT_SAMPLES_SQL


def filter_images(spark: SparkSession, root: str, kernel_name: str = "sobelV3x3") -> DataFrame:
    """Every 20x20 sample filtered with a named 3x3 kernel: an 18x18 image, no padding."""
    k = kernel(kernel_name)
    return square_samples(spark, root).select("name", filter_image(F.col("features"), k, SIDE, SIDE).alias("filtered"))


def block_convolution(spark: SparkSession, root: str, kernel_name: str = "emboss3x3", block: int = 5) -> DataFrame:
    """Emboss filter applied per 5x5 tile, absolute values clamped at 255 and scaled to 0..1."""
    k = kernel(kernel_name)
    return square_samples(spark, root).select(
        "name", block_conv_column(F.col("features"), k, block).alias("convolution")
    )


def _bank_column(name: str) -> str:
    """``sobelH3x3`` -> ``sobel_h``."""
    base = name.replace("3x3", "")
    out = []
    for ch in base:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)


def filter_bank(spark: SparkSession, root: str, block: int = 5) -> DataFrame:
    """Block-convolution features of the configured kernel bank, one column per kernel."""
    rows = square_samples(spark, root)
    return rows.select(
        "name", *[block_conv_column(F.col("features"), kernel(k), block).alias(_bank_column(k)) for k in FILTER_BANK]
    )


def projection_features(spark: SparkSession, root: str) -> DataFrame:
    """Column/row ink profiles and half-against-half asymmetry of every sample."""
    return with_projection_features(samples(spark, root), "features", "projection").select("name", "projection")


def projection_feature_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Projection features of every 20x20 sample, a collision report, and the stored table."""
    rows = samples(spark, root).filter(F.size("features") == PIXELS)
    target = out or run_dir(spark, "projection_features")
    with persisted(with_projection_features(rows, "features", "projection")) as feats:
        feats.agg(
            F.count("*").alias("samples"),
            F.count_distinct("features").alias("distinct_pixels"),
            F.count_distinct("projection").alias("distinct_projections"),
        ).write.mode("overwrite").parquet(f"{target}/collisions")
        feats.select("name", "label", "projection").write.mode("overwrite").parquet(f"{target}/projection")
    return spark.read.parquet(f"{target}/projection")


def convolution_pipeline(k: int = 60, kernel_name: str = "emboss3x3", block: int = 5) -> Pipeline:
    """Block convolution then ``k`` principal components (projection not centred)."""
    return Pipeline(
        stages=[
            BlockConvolution(inputCol="features", outputCol="conv", kernelName=kernel_name, blockSize=block),
            ArrayAssembler(inputCols=["conv"], outputCol="conv_vec"),
            PCA(k=k, inputCol="conv_vec", outputCol="pca"),
        ]
    )


def convolution_feature_job(spark: SparkSession, root: str, k: int = 60, out: str | None = None) -> DataFrame:
    """Emboss block features reduced to ``k`` components fitted on training rows only.

    Writes the training and test feature tables (``split=train`` / ``split=test``
    folders, one pass) and returns all rows.
    """
    target = out or run_dir(spark, "convolution_features")
    with persisted(samples(spark, root).filter(F.size("features") == PIXELS)) as rows:
        model = convolution_pipeline(k).fit(training(rows))
        feats = model.transform(rows).select(
            "name", "label", vector_to_array("pca").alias("convolution"),
            F.when(F.col("file").startswith("train/"), "train").otherwise("test").alias("split"),
        )
        feats.write.mode("overwrite").partitionBy("split").parquet(target)
    return spark.read.parquet(target).select("name", "label", "convolution")


#: Kernels whose components make up the multi-kernel features.
COMPONENT_KERNELS = ("emboss", "edgeH", "edgeV")
#: A kernel of the user's own: Scharr's horizontal gradient, halved towards grey.
SCHARR = {"weights": [3.0, 0.0, -3.0, 10.0, 0.0, -10.0, 3.0, 0.0, -3.0], "divisor": 32.0, "bias": 128.0}


def multi_kernel_feature_job(spark: SparkSession, root: str, k: int = 60, out: str | None = None) -> DataFrame:
    """Block features of three kernels, each reduced to ``k`` components of its own.

    All components are fitted in one pass over the training rows.  The model is saved, and the training and test
    feature tables are written as ``split=train`` and ``split=test`` folders.
    """
    target = out or run_dir(spark, "multi_kernel_features")
    # Fitting and scoring both read the pixels: parse the text once.
    rows = materialize(square_samples(spark, root).select("name", "label", "features", "file"), "kernel_samples")
    columns = [f"pca_convol_{n}" for n in COMPONENT_KERNELS]
    model = KernelComponents(inputCol="features", outputCols=columns, kernelNames=list(COMPONENT_KERNELS), k=k).fit(training(rows))
    model.write().overwrite().save(f"{target}/model")
    split = F.when(F.col("file").startswith("train/"), "train").otherwise("test")
    model.transform(rows).select("name", "label", *columns, split.alias("split")).write.mode("overwrite").partitionBy("split").parquet(f"{target}/features")
    return spark.read.parquet(f"{target}/features").select("name", "label", *columns)


def custom_kernel_feature_job(spark: SparkSession, root: str, out: str | None = None, block: int = 5, **settings) -> DataFrame:
    """Block-convolution features with a kernel given by its weights, divisor and bias.

    The settings are saved as a feature model, loaded in a new session, and the loaded copy makes the table; a row
    that differs from the one made before saving raises.
    """
    target = out or run_dir(spark, "custom_kernel_features")
    model = PipelineModel([BlockConvolution(inputCol="features", outputCol="convolution", blockSize=block, **(settings or SCHARR))])
    model.write().overwrite().save(f"{target}/model")
    rows = materialize(square_samples(spark, root).select("name", "label", "features"), "kernel_samples")
    before = model.transform(rows)
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(f"{target}/model")
    made = loaded.transform(before.withColumnRenamed("convolution", "before"))
    checked = made.select("name", "label", F.when(F.col("before").eqNullSafe(F.col("convolution")), F.col("convolution")).otherwise(
        F.raise_error(F.lit("the loaded feature model gives other values than the saved one"))).alias("convolution"))
    checked.write.mode("overwrite").parquet(f"{target}/features")
    return spark.read.parquet(f"{target}/features")


# Reference SQL (DuckDB) of the per-image queries, over the raw tables.
_SQUARE = f"SELECT * FROM ({KEPT_SAMPLES_SQL}) WHERE len(features) = 400"

FILTER_IMAGES_SQL = f"SELECT name, {filter_sql(kernel('sobelV3x3'), SIDE)} AS filtered FROM ({_SQUARE})"

BLOCK_CONVOLUTION_SQL = f"""
SELECT name, {block_convolution_sql(kernel('emboss3x3'), SIDE, 5)} AS convolution FROM ({_SQUARE})
"""

CUSTOM_KERNEL_FEATURE_JOB_SQL = f"""
SELECT name, label, {block_convolution_sql(Kernel(**SCHARR), SIDE, 5)} AS convolution FROM ({_SQUARE})
"""

FILTER_BANK_SQL = "SELECT name, " + ", ".join(
    f"{block_convolution_sql(kernel(k), SIDE, 5)} AS {_bank_column(k)}" for k in FILTER_BANK
) + f" FROM ({_SQUARE})"

_COUNTS = "SELECT *, {} AS col, {} AS row, {} AS symx, {} AS symy FROM ({})"

PROJECTION_FEATURES_SQL = (
    f"SELECT name, {scaled_concat_sql('col', 'row', 'symx', 'symy')} AS projection FROM ("
    + _COUNTS.format(*projection_sql(), KEPT_SAMPLES_SQL)
    + ")"
)

PROJECTION_FEATURE_JOB_SQL = (
    f"SELECT name, label, {scaled_concat_sql('col', 'row', 'symx', 'symy')} AS projection FROM ("
    + _COUNTS.format(*projection_sql(), _SQUARE)
    + ")"
)
