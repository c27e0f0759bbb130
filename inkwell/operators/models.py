"""Classifier pipelines: label/feature indexing around a Spark ML learner.

The "indexed pipeline" indexes labels (most frequent first), marks feature
positions with few distinct values as categorical, trains the learner and
maps predicted indices back to label text.  Every stage is fitted on the
training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.forest import ForestClassifier

# Preset of the forest classifier.
FOREST_MAIN = {"numTrees": 100, "maxDepth": 15, "minInstancesPerNode": 5}


def _megabytes(text: str | None, default: int) -> int:
    if not text:
        return default
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    return int(float(t[:-1]) * units[t[-1]]) if t[-1] in units else int(int(t) / 2**20)


def tree_memory_mb(spark: SparkSession, share: float = 0.25, cap: int = 256) -> int:
    """Per-task memory for tree split statistics, sized to the heap and cores of one executor.

    Tree learners reserve this much per running task; sizing it from the
    executor heap keeps concurrent tasks within memory.  The trees grown are
    the same; a smaller value only splits the work into more passes.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.startswith("local"):
        heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() // 2**20
        cores = sc.defaultParallelism
    else:
        heap = _megabytes(conf.get("spark.executor.memory", None), 1024)
        cores = int(conf.get("spark.executor.cores", "1"))
    return max(16, min(cap, int(heap * share / max(cores, 1))))


def with_vector(df: DataFrame, src: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(src)))


def fit_indexed(train: DataFrame, learner, max_categories: int) -> PipelineModel:
    """Fit the indexed pipeline on ``train`` (columns ``label``, ``vec``).

    The label indexer is fitted strictly, so the learner sees exactly the
    training classes; for scoring it is relaxed so that an unseen label does
    not fail the job (its indexed label falls outside the known classes).
    """
    prepared = train.withColumn("label_text", F.col("label").cast("string"))
    label_model = StringIndexer(inputCol="label_text", outputCol="indexed_label",
                                stringOrderType="frequencyDesc").fit(prepared)
    feature_ix = VectorIndexer(inputCol="vec", outputCol="indexed_features", maxCategories=max_categories,
                               handleInvalid="keep")
    learner = learner.setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    decoder = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=label_model.labels)
    model = Pipeline(stages=[label_model, feature_ix, learner, decoder]).fit(prepared)
    model.stages[0].setHandleInvalid("keep")
    return model


def score_indexed(model: PipelineModel, rows: DataFrame) -> DataFrame:
    prepared = rows.withColumn("label_text", F.col("label").cast("string"))
    return model.transform(prepared)


def random_forest(**params) -> ForestClassifier:
    p = dict(FOREST_MAIN)
    p.update(params)
    return ForestClassifier(**p)


def decision_tree(**params) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(**params)


def boosted_trees(**params) -> GBTClassifier:
    p = {"maxIter": 10}
    p.update(params)
    return GBTClassifier(**p)


def binary_logistic(**params) -> LogisticRegression:
    p = {"maxIter": 50, "regParam": 0.05, "elasticNetParam": 0.8, "tol": 1e-6, "threshold": 0.5,
         "fitIntercept": True, "family": "binomial"}
    p.update(params)
    return LogisticRegression(**p)


def multinomial_logistic(**params) -> LogisticRegression:
    p = {"family": "multinomial", "fitIntercept": False, "regParam": 0.0}
    p.update(params)
    return LogisticRegression(**p)


def one_vs_rest(**params) -> OneVsRest:
    return OneVsRest(classifier=LogisticRegression(**params))


def perceptron(layers: list[int], **params) -> MultilayerPerceptronClassifier:
    p = {"blockSize": 128, "maxIter": 100, "seed": 1234}
    p.update(params)
    return MultilayerPerceptronClassifier(layers=layers, **p)


def probability_array(col: str = "probability"):
    return vector_to_array(F.col(col))


def class_one_probability(col: str = "probability"):
    return F.get(vector_to_array(F.col(col)), 1)
