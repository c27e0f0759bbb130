"""Queries and jobs over stored feature rows (``feature_rows``)."""

from __future__ import annotations

from pyspark.ml.feature import PCA, MinMaxScaler, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.vectors import append_element as append_value
from inkwell.functions.vectors import first_element, l2_normalize as l2_unit
from inkwell.operators.keys import best_per_key, merge_by_key
from inkwell.session import read_table, run_dir
from inkwell.sources.features import FAMILIES, family_rows, read_family, read_merged, write_family_folders


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_rows")


def append_element(spark: SparkSession, root: str, value: float = 100.0) -> DataFrame:
    """Every stored vector with a constant appended (null stays null)."""
    return _rows(spark, root).select("name", "family", append_value(F.col("features"), value).alias("extended"))


def vector_element(spark: SparkSession, root: str) -> DataFrame:
    """First element of every stored vector with ``(name, family)`` packed as a pair."""
    return _rows(spark, root).select(
        F.struct("name", "family").alias("pair"), first_element(F.col("features")).alias("first")
    )


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Expectation vectors scaled to unit Euclidean length."""
    rows = _rows(spark, root).filter(F.col("family") == "expectation")
    return rows.select("name", l2_unit(F.col("features")).alias("normalized"))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Convolution vectors rescaled per position to 0..1 (0.5 where a position is constant)."""
    rows = _rows(spark, root).filter((F.col("family") == "convolution") & F.col("features").isNotNull())
    vec = rows.select("name", array_to_vector("features").alias("v"))
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vec)
    return model.transform(vec).select("name", vector_to_array("s").alias("scaled"))


def index_features(spark: SparkSession, root: str, max_categories: int = 2) -> DataFrame:
    """Projection positions with at most ``max_categories`` values recoded as category indices."""
    rows = _rows(spark, root).filter((F.col("family") == "projection") & F.col("features").isNotNull())
    vec = rows.select("name", array_to_vector("features").alias("v"))
    model = VectorIndexer(inputCol="v", outputCol="i", maxCategories=max_categories, handleInvalid="keep").fit(vec)
    return model.transform(vec).select("name", vector_to_array("i").alias("indexed"))


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    """Expectation labels as text, indexed most frequent first (ties by text)."""
    labels = _rows(spark, root).filter(F.col("family") == "expectation").select(
        F.col("label").cast("string").alias("label")
    )
    model = StringIndexer(inputCol="label", outputCol="index", stringOrderType="frequencyDesc").fit(labels)
    counts = labels.groupBy("label").agg(F.count("*").alias("frequency"))
    return model.transform(counts).select("label", "frequency", "index")


def concat_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Expectation ++ projection for names with exactly one distinct row of each, both non-null."""
    rows = _rows(spark, root).filter(F.col("family").isin("expectation", "projection")).distinct()
    is_e, is_p = F.col("family") == "expectation", F.col("family") == "projection"
    per_name = rows.groupBy("name").agg(
        F.count(F.when(is_e, 1)).alias("ne"),
        F.count(F.when(is_p, 1)).alias("np"),
        F.max(F.when(is_e, F.col("features"))).alias("e"),
        F.max(F.when(is_p, F.col("features"))).alias("p"),
    )
    ok = (F.col("ne") == 1) & (F.col("np") == 1) & F.col("e").isNotNull() & F.col("p").isNotNull()
    return per_name.filter(ok).select("name", F.concat("e", "p").alias("features"))


def join_families(rows: DataFrame) -> DataFrame:
    """Inner join of the three families on name; every row combination is kept."""
    e = family_rows(rows, "expectation")
    p = family_rows(rows, "projection").drop("label")
    c = family_rows(rows, "convolution").drop("label")
    return e.join(p, "name").join(c, "name").select(
        "name", "label", F.concat("expectation", "projection", "convolution").alias("features")
    )


def join_feature_families(spark: SparkSession, root: str) -> DataFrame:
    """Names present in all three families with their vectors concatenated."""
    return join_families(_rows(spark, root))


def feature_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Names whose stored rows are not exactly one per family with one label."""
    fam = F.col("family")
    per_name = _rows(spark, root).groupBy("name").agg(
        *[F.count(F.when(fam == f, 1)).alias(f"{f}_rows") for f in FAMILIES],
        F.count_distinct("label").alias("distinct_labels"),
    )
    bad = (
        (F.col("expectation_rows") != 1)
        | (F.col("projection_rows") != 1)
        | (F.col("convolution_rows") != 1)
        | (F.col("distinct_labels") > 1)
    )
    return per_name.filter(bad)


def read_feature_family(spark: SparkSession, root: str, family: str = "projection") -> DataFrame:
    """One family as ``(name, label, <family>)``, repeats and null vectors kept."""
    return family_rows(_rows(spark, root), family)


def merge_parquet_schemas(spark: SparkSession, root: str, parent: str | None = None) -> DataFrame:
    """Each family stored in its own folder and column, read back with merged schemas."""
    target = parent or f"{run_dir(spark, 'feature_families')}"
    write_family_folders(_rows(spark, root), target)
    merged = read_merged(spark, target)
    return merged.select("name", "label", *FAMILIES, "family")


def filter_family_partition(spark: SparkSession, root: str, family: str = "convolution",
                            parent: str | None = None) -> DataFrame:
    """One family read from family folders; partition pruning skips the other folders."""
    target = parent or f"{run_dir(spark, 'feature_families')}"
    write_family_folders(_rows(spark, root), target)
    return read_family(spark, target, family, "vector")


def _batch_best(batch: DataFrame) -> DataFrame:
    """Within one batch: per (name, family) the row with the larger label, then
    non-null features, then the larger features array."""
    return best_per_key(
        batch.distinct(),
        ["name", "family"],
        [F.col("label"), F.col("features").isNotNull(), F.col("features")],
        ["label", "features"],
    ).select("name", "family", "label", "features")


def upsert_feature_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge two batches of feature rows into a stored table keyed by (name, family).

    Batch one holds names ending in an even digit before ``.bmp``; batch two all
    rows.  Each merge writes a new version of the table; later batches win.
    """
    base = store or run_dir(spark, "feature_store")
    rows = _rows(spark, root)
    even = rows.filter(F.col("name").rlike(r"[02468]\.bmp$"))
    batches = [even, rows]
    current = None
    for version, batch in enumerate(batches, start=1):
        updates = _batch_best(batch)
        merged = updates if current is None else merge_by_key(current, updates, ["name", "family"])
        path = f"{base}/v{version}"
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    return current


def pca_project(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Distinct projection rows projected on their ``k`` leading principal components."""
    rows = _rows(spark, root).filter((F.col("family") == "projection") & F.col("features").isNotNull()).distinct()
    vec = rows.select("name", array_to_vector("features").alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    return model.transform(vec).select("name", vector_to_array("p").alias("pca"))


# Reference SQL (DuckDB) of the queries above, over the raw tables.
APPEND_ELEMENT_SQL = """
SELECT name, family, CASE WHEN features IS NOT NULL THEN list_append(features, 100.0) END AS extended
FROM feature_rows
"""

VECTOR_ELEMENT_SQL = """
SELECT {'name': name, 'family': family} AS pair, features[1] AS first FROM feature_rows
"""

L2_NORMALIZE_SQL = """
SELECT name,
       CASE WHEN n = 0 THEN features ELSE list_transform(features, lambda x: x / n) END AS normalized
FROM (SELECT name, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n
      FROM feature_rows WHERE family = 'expectation')
"""

MINMAX_SCALE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, name, features FROM feature_rows
           WHERE family = 'convolution' AND features IS NOT NULL),
     e AS (SELECT rid, name, i, features[i] AS x FROM r, range(1, len(features) + 1) t(i)),
     b AS (SELECT i, min(x) AS lo, max(x) AS hi FROM e GROUP BY i)
SELECT name, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY e.i) AS scaled
FROM e JOIN b USING (i) GROUP BY rid, name
"""

INDEX_FEATURES_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, name, features FROM feature_rows
           WHERE family = 'projection' AND features IS NOT NULL),
     e AS (SELECT rid, name, i, features[i] AS x FROM r, range(1, len(features) + 1) t(i)),
     d AS (SELECT DISTINCT i, x FROM e),
     c AS (SELECT i, count(*) AS k FROM d GROUP BY i),
     rk AS (SELECT i, x, CAST(row_number() OVER (PARTITION BY i ORDER BY CASE WHEN x = 0 THEN 0 ELSE 1 END, x) - 1
                              AS DOUBLE) AS ix FROM d)
SELECT name, list(CASE WHEN c.k <= 2 THEN rk.ix ELSE e.x END ORDER BY e.i) AS indexed
FROM e JOIN c USING (i) JOIN rk USING (i, x) GROUP BY rid, name
"""

INDEX_LABELS_SQL = """
SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS DOUBLE) AS index
FROM (SELECT CAST(label AS VARCHAR) AS label, count(*) AS frequency FROM feature_rows
      WHERE family = 'expectation' GROUP BY 1)
"""

CONCAT_VECTORS_SQL = """
WITH d AS (SELECT DISTINCT name, label, family, features FROM feature_rows
           WHERE family IN ('expectation', 'projection'))
SELECT name, list_concat(max(features) FILTER (WHERE family = 'expectation'),
                         max(features) FILTER (WHERE family = 'projection')) AS features
FROM d GROUP BY name
HAVING count(*) FILTER (WHERE family = 'expectation') = 1 AND count(*) FILTER (WHERE family = 'projection') = 1
   AND count(*) FILTER (WHERE features IS NULL) = 0
"""

JOIN_FEATURE_FAMILIES_SQL = """
SELECT e.name, e.label,
       CASE WHEN e.features IS NULL OR p.features IS NULL OR c.features IS NULL THEN NULL
            ELSE list_concat(list_concat(e.features, p.features), c.features) END AS features
FROM feature_rows e
JOIN feature_rows p ON p.name = e.name AND p.family = 'projection'
JOIN feature_rows c ON c.name = e.name AND c.family = 'convolution'
WHERE e.family = 'expectation'
"""

FEATURE_KEY_CHECK_SQL = """
SELECT name, count(*) FILTER (WHERE family = 'expectation') AS expectation_rows,
       count(*) FILTER (WHERE family = 'projection') AS projection_rows,
       count(*) FILTER (WHERE family = 'convolution') AS convolution_rows,
       count(DISTINCT label) AS distinct_labels
FROM feature_rows GROUP BY name
HAVING expectation_rows <> 1 OR projection_rows <> 1 OR convolution_rows <> 1 OR distinct_labels > 1
"""

READ_FEATURE_FAMILY_SQL = """
SELECT name, label, features AS projection FROM feature_rows WHERE family = 'projection'
"""

MERGE_PARQUET_SCHEMAS_SQL = """
SELECT name, label,
       CASE WHEN family = 'expectation' THEN features END AS expectation,
       CASE WHEN family = 'projection' THEN features END AS projection,
       CASE WHEN family = 'convolution' THEN features END AS convolution,
       family
FROM feature_rows
"""

FILTER_FAMILY_PARTITION_SQL = """
SELECT name, label, features AS vector FROM feature_rows WHERE family = 'convolution'
"""

UPSERT_FEATURE_TABLE_SQL = """
WITH batches AS (
  SELECT DISTINCT 1 AS batch, name, family, label, features FROM feature_rows
  WHERE regexp_matches(name, '[02468]\\.bmp$')
  UNION ALL
  SELECT DISTINCT 2 AS batch, name, family, label, features FROM feature_rows
)
SELECT name, family, label, features FROM batches
QUALIFY row_number() OVER (PARTITION BY name, family
                           ORDER BY batch DESC, label DESC, features IS NOT NULL DESC, features DESC) = 1
"""
