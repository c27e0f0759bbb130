"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, component)`` for ``edges`` of longs ``(a, b)``.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    one, then ties itself and its smaller neighbours to the smallest.  The edges shrink towards stars
    around the smallest nodes in a logarithmic number of rounds.  Each round is written to the shared
    folder, so lineage stays short and a lost executor costs one round.  Minimums are combined before
    the shuffle, and adaptive execution splits the join on a node with many edges.
    """
    last = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a != b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.filter("a != b").distinct(), "components")
        # A round that returns the same edges has reached stars; sums of hashes tell, whatever the order.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == last or not now[0]:
            break
        last = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
