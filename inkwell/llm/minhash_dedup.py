"""Group near-duplicate documents with MinHash and sequential Bayesian verification.

A document is its set of word shingles.  Documents with equal sets are one *node*.  MinHash bands bring
similar nodes together; each candidate pair then compares its signatures batch by batch and stops as
soon as the chance that the pair is similar enough falls below ``miss``.  Pairs that survive are
confirmed on their full sets.

Bands do not list all pairs of a bucket.  A shingle that no other candidate has is *private*: it can only
lower a similarity, so the counts of the other shingles bound what two nodes can share, and pairs that
cannot reach the threshold are never formed.  First every node is compared with the leader of each of its
buckets, the node with the smallest private share.  In a group of edited copies that is the one closest to
the original, so this joins most of the group.  Then nodes of different components that still share at least
two buckets are compared, so no link that would join two is missed.  Two buckets, because texts that have
only a common passage in common meet in one far more often.

Edge cases: a text without words has an empty set and is linked with nothing; fewer words than a shingle
count as one shingle; rows without ``doc_id`` are linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.components import connected_components
from inkwell.llm.tokens import LOWER, flat_texts, mix, slabs, slice_hashes, word_hashes
from inkwell.llm.windows import ragged
from inkwell.session import materialize, read_table

#: 36 bands of 5 rows: a pair of similarity 0.8 agrees in no band with a chance of 6 in ten million, and
#: in fewer than two with a chance of 1 in 90,000.
BANDS, ROWS = 36, 5
#: Signature values compared before the posterior is looked at again.
BATCH = 36
#: Shingles are counted in so many parts by hash; two nodes share no more of a part than the smaller count.
PARTS = 16
#: Bits that number the documents of one slab when shingles are sorted.
_SLAB_BITS = 12

_constants = np.random.default_rng(4).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = (_constants[0] | np.uint32(1))[:, None], _constants[1][:, None]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slabs of documents: their different shingles as sorted hashes end to end, and ``n + 1`` offsets."""
    data, offsets = flat_texts(texts)
    for first, last in slabs(offsets, 1 << 18, 1 << _SLAB_BITS):
        text = LOWER[data[offsets[first] : offsets[last]]]
        words, _, _, places = word_hashes(text, offsets[first : last + 1] - offsets[first])
        counts = np.diff(places)
        shingles = np.where(counts, np.maximum(counts - size + 1, 1), 0)
        document = np.repeat(np.arange(last - first), shingles)
        starts = ragged(places[:-1], shingles)
        hashes = slice_hashes(words, starts, np.minimum(starts + size, places[1:][document]))
        ranked = np.sort((document.astype(np.uint64) << np.uint64(64 - _SLAB_BITS)) | (hashes >> np.uint64(_SLAB_BITS)))
        if len(ranked):
            ranked = ranked[np.concatenate(([True], ranked[1:] != ranked[:-1]))]
        owner = (ranked >> np.uint64(64 - _SLAB_BITS)).astype(np.int64)
        yield ranked & np.uint64((1 << (64 - _SLAB_BITS)) - 1), np.searchsorted(owner, np.arange(last - first + 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    values = (shingles >> np.uint64(12)).astype(np.uint32)
    best = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(best, (_FACTORS * values[at : at + 2048] + _SHIFTS).min(axis=1), out=best)
    return best


def node_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One id for each set of shingles: equal sets, equal ids."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(9).integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            at = 0
            for hashes, offsets in shingle_sets(batch["text"], size):
                n = len(offsets) - 1
                signatures = np.stack([signature(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
                bands = (signatures.reshape(n, BANDS, ROWS).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                part = np.repeat(np.arange(n) * PARTS, np.diff(offsets)) + (hashes % np.uint64(PARTS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][at : at + n],
                        pa.array(np.diff(offsets)),
                        pa.FixedSizeListArray.from_arrays(np.bincount(part, minlength=n * PARTS).astype(np.int32), PARTS).cast(pa.list_(pa.int32())),
                        pa.array(node_ids(hashes, offsets)),
                        pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), mix(bands).view(np.int64).ravel()),
                        pa.array([x.tobytes() for x in signatures.astype(np.uint8)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "parts", "node", "bands", "signature"],
                )
                at += n

    return run


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of batches compared, the matches below which a pair is given up.

    With an even prior, ``m`` matches in ``n`` leave ``P(similarity >= s) = P(Binomial(n + 1, s) <= m)``.
    Signature values keep eight bits, so different ones match once in 256.
    """
    s = similarity + (1 - similarity) / 256
    bounds = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def _survivors(bounds: list[int]):
    """Keep the pairs that no batch of their signatures rules out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for x in ("left", "right"))
            active, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for i, bound in enumerate(bounds):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches[active] += (left[active, part] == right[active, part]).sum(axis=1)
                active = active[matches[active] >= bound]
            chosen = pa.array(active)
            yield pa.RecordBatch.from_arrays([batch["a"].take(chosen), batch["b"].take(chosen)], ["a", "b"])

    return run


def _confirm(size: int, percent: int):
    """Keep the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, at = [], 0
            left = (h[o[i] : o[i + 1]] for h, o in shingle_sets(batch["left"], size) for i in range(len(o) - 1))
            right = (h[o[i] : o[i + 1]] for h, o in shingle_sets(batch["right"], size) for i in range(len(o) - 1))
            for at, (x, y) in enumerate(zip(left, right)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    linked.append(at)
            chosen = pa.array(linked, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["a"].take(chosen), batch["b"].take(chosen)], ["a", "b"])

    return run


def _own_text(size: int):
    """Drop rows whose text is not that of their node (another row may have the same ``doc_id``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [node_ids(h, o) for h, o in shingle_sets(batch["text"], size)]
            same = np.concatenate(nodes or [np.empty(0, np.int64)]) == batch["node"].to_numpy()
            yield batch.filter(pa.array(same)).select(["node", "text"])

    return run


def _node_shingles(size: int):
    """One row for each different shingle of each node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, at = batch["node"].to_numpy(), 0
            for hashes, offsets in shingle_sets(batch["text"], size):
                owners = nodes[at : at + len(offsets) - 1]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(owners, np.diff(offsets))), pa.array(hashes.view(np.int64))], ["node", "shingle"])
                at += len(owners)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if ``100 * intersection >= percent * union`` of their shingle sets.
    ``component_id`` is the smallest ``doc_id`` reachable over links; that document is ``kept``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        docs.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, parts array<int>, node long, bands array<long>, signature binary"), "near_duplicates"
    )
    usable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = usable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # Documents with equal sets are one node from here on: a text with many copies costs no more than another.
    distinct = materialize(usable.select("node", "n_shingles", "parts", "bands", "signature").dropDuplicates(["node"]), "near_duplicates")
    bands = distinct.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    crowded = materialize(bands.join(buckets, "bucket", "left_semi"), "near_duplicates")
    signatures = materialize(
        distinct.join(crowded.select("node").distinct(), "node", "left_semi").select("node", "parts", "signature"), "near_duplicates"
    )
    named = nodes.join(signatures.select("node"), "node", "left_semi")
    texts = materialize(docs.join(named, "doc_id").select("node", "text").mapInArrow(_own_text(shingle), "node long, text string").dropDuplicates(["node"]), "near_duplicates")

    # Private shingles are found without a join: their smallest and largest owner are the same.
    owners = texts.mapInArrow(_node_shingles(shingle), "node long, shingle long").groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    private = owners.filter("node = last").groupBy("node").agg(F.array(*(F.count_if(F.col("shingle") % PARTS == i) for i in range(PARTS))).alias("private"))
    common = [F.col("parts")[i] - F.coalesce(F.col("private")[i], F.lit(0)) for i in range(PARTS)]
    counts = signatures.join(private, "node", "left").select("node", F.array(*common).cast("array<int>").alias("common"), sum(common).alias("n_common"))
    crowded = materialize(crowded.join(counts, "node").filter(f"100 * n_common >= {percent} * n_shingles"), "near_duplicates")
    most = " + ".join(f"least(common[{i}], other_common[{i}])" for i in range(PARTS))
    can_link = f"{100 + percent} * ({most}) >= {percent} * (n_shingles + other_n_shingles)"

    def beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for end, side in (("a", "left"), ("b", "right")):
            pairs = pairs.join(table.select(F.col("node").alias(end), F.col(column).alias(side)), end)
        return pairs

    bounds = least_matches(percent / 100, miss)
    survivors = lambda pairs: beside(pairs, signatures, "signature").mapInArrow(_survivors(bounds), "a long, b long")
    confirmed = lambda pairs: beside(pairs, texts, "text").mapInArrow(_confirm(shingle, percent), "a long, b long")

    closest = F.max(F.struct((F.col("n_common") / F.col("n_shingles")).alias("share"), F.col("node").alias("leader"), F.col("n_shingles").alias("other_n_shingles"), F.col("common").alias("other_common")))
    leaders = materialize(crowded.groupBy("bucket").agg(closest.alias("closest")).select("bucket", "closest.*"), "near_duplicates")
    led = crowded.join(leaders, "bucket").filter(f"node != leader AND {can_link}").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = materialize(confirmed(survivors(led)), "near_duplicates")
    joined = connected_components(links)

    # Pairs between components.  In each bucket only nodes outside the leader's component look for partners, and
    # a pair is formed in the first bucket that both share.
    member = crowded.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")).join(leaders.select("bucket", "leader"), "bucket")
    home = F.max(F.when(F.col("node") == F.col("leader"), F.col("component")))
    split = member.groupBy("bucket").agg(home.alias("home"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    member = (
        member.join(split.select("bucket", "home"), "bucket")
        .groupBy("node", "n_shingles", "common", "component")
        .agg(F.collect_set(F.struct("bucket", "home")).alias("places"))
        .filter("size(places) > 1")
        .select("node", "n_shingles", "common", "component", F.sort_array("places.bucket").alias("buckets"), F.inline("places"))
    )
    member = materialize(member, "near_duplicates")
    other = member.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("node", "n_shingles", "common", "component", "buckets")))
    between = (
        member.filter("component != home")
        .join(other, "bucket")
        .filter(f"component != other_component AND (other_component = home OR component < other_component) AND {can_link}")
        .filter("array_intersect(buckets, other_buckets)[0] = bucket AND size(array_intersect(buckets, other_buckets)) > 1")
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    )
    more = materialize(confirmed(survivors(between)), "near_duplicates")
    components = connected_components(links.unionByName(more)) if not more.isEmpty() else joined

    labelled = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    label = labelled.join(first, "component").select("node", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "node")
        .join(label, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), alone).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4)
