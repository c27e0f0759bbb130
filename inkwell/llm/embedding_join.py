"""Link near-duplicate embeddings by a pigeonhole join over subspaces.

Two unit vectors of cosine ``c`` lie ``2 - 2c`` apart, squared.  After a rotation that spreads the distance
evenly, cut the vectors into blocks of a few dimensions: in at least one block the pair stays within the
block's share of that distance.  So each block joins the vectors that are near in it, by cells over its
first two dimensions, and the union of these candidates is checked on whole vectors.

Tasks return counts and a spanning set of links, never all pairs.  A pair that several blocks find counts
in the first of them.  Equal vectors are merged first and counted by their number.  Crowded cells are cut
along the next two dimensions of their block, as long as it has more; what stays crowded is tiled, and each
task compares one tile of a cell's own vectors with one tile of all that may be near them.

Edge cases: a vector that is null, empty or zero, or holds a null or non-finite component, and one without
a label, links with nothing; identical repeated rows are one vector; vectors of different length never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.components import connected_components
from inkwell.llm.tokens import mix
from inkwell.session import materialize, read_table

#: Dimensions of a block.
BLOCK = 8
#: Vectors in a tile; a task holds two tiles.
SHARE = 4096


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in a fixed random basis."""
    size = vectors.shape[1]
    basis, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ basis


def _blocks(size: int, cosine: float) -> list[tuple[slice, float]]:
    """The dimensions of each block and its share of the squared distance, with room for rounding."""
    return [(slice(a, min(a + BLOCK, size)), (2 - 2 * cosine) * (min(a + BLOCK, size) - a) / size + 1e-9) for a in range(0, size, BLOCK)]


def _cells(points: np.ndarray, seeds: np.ndarray, cosine: float, split: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Block, dimensions left to cut, and the row, cell and ``home`` of every place where a vector may have neighbours.

    ``home`` marks a vector's own cell.  Cells in ``split`` (sorted) are cut further.
    """
    for number, (dims, budget) in enumerate(_blocks(points.shape[1], cosine)):
        radius = np.sqrt(budget)
        block = points[:, dims]
        row, home = np.arange(len(points)), np.ones(len(points), bool)
        cell = mix(seeds + np.uint64(number))
        for at in range(0, block.shape[1], 2):
            for axis in range(at, min(at + 2, block.shape[1])):
                low, own, high = (np.floor((block[row, axis] + shift) / (4 * radius)).astype(np.int64) for shift in (-radius, 0, radius))
                # A cell is wider than twice the radius, so a vector is near two of them at most.
                both = np.flatnonzero(high > low)
                place = np.concatenate((low, high[both]))
                row, home, own, cell = (np.concatenate((x, x[both])) for x in (row, home, own, cell))
                home, cell = home & (place == own), mix(cell + mix(place.astype(np.uint64) + np.uint64(1)))
            left = max(0, block.shape[1] - at - 2)
            more = np.isin(cell, split) if left else np.zeros(len(cell), bool)
            yield number, left, row[~more], cell[~more], home[~more]
            row, home, cell = row[more], home[more], cell[more]
            if not len(row):
                break


def _place(cosine: float, split: np.ndarray, tiled: np.ndarray | None = None, tiles: np.ndarray | None = None):
    """How full each cell is, or with ``tiled`` (sorted cells) and their ``tiles`` the vectors for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, seeds, spread = (batch[x].to_numpy() for x in ("size", "seed", "hash"))
            raw = batch["embedding"].to_pylist()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                points = rotated(np.array([raw[i] for i in rows], np.float64))
                for number, left, row, cell, home in _cells(points, seeds[rows].view(np.uint64), cosine, split):
                    if tiled is None:
                        cells, index = np.unique(cell, return_inverse=True)
                        columns = (cells.view(np.int64), np.full(len(cells), left), np.bincount(index, home, len(cells)).astype(np.int64), np.bincount(index, minlength=len(cells)))
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["cell", "left", "homes", "places"])
                        continue
                    down, across = np.ones((2, len(cell)), np.int64)
                    if len(tiled):
                        slot = np.minimum(np.searchsorted(tiled, cell), len(tiled) - 1)
                        down, across = np.where(tiled[slot] == cell, tiles[:, slot], 1)
                    own = spread[rows[row]]
                    # As one of the cell's own, a vector meets every tile of the others, and the other way round;
                    # a crowded cell without own vectors has no tiles.
                    first, second = np.where(home, across, 0), down
                    one, two = np.repeat(np.arange(len(cell)), first), np.repeat(np.arange(len(cell)), second)
                    step = lambda n: np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    part = np.concatenate(((own % np.maximum(down, 1))[one] * across[one] + step(first), step(second) * across[two] + (own % across)[two]))
                    which, mine = np.concatenate((one, two)), np.repeat([True, False], [len(one), len(two)])
                    for piece in np.array_split(np.arange(len(which)), len(which) // 10_000 + 1):
                        out = batch.select(["vec_id", "embedding", "weight"]).take(pa.array(rows[row[which[piece]]]))
                        for name, value in (("block", np.full(len(piece), number)), ("cell", cell[which[piece]].view(np.int64)), ("part", part[piece]), ("mine", mine[piece])):
                            out = out.append_column(name, pa.array(value))
                        yield out

    return run


def _link(cosine: float):
    """Links of a tile of own vectors: ``(a, b, n)`` has ``n`` new neighbours of ``a`` and ties ``a`` to ``b``."""

    def run(table: pa.Table) -> pa.Table:
        mine = table["mine"].to_numpy(zero_copy_only=False)
        own, others = np.flatnonzero(mine), np.flatnonzero(~mine)
        if not len(own) or not len(others):
            return pa.table({x: pa.array([], pa.int64()) for x in "abn"})
        ids, weight = table["vec_id"].to_numpy(), table["weight"].to_numpy()
        vectors = np.array(table["embedding"].to_pylist(), np.float64)
        points = rotated(vectors)
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        blocks = _blocks(points.shape[1], cosine)
        number = table["block"][0].as_py()
        dims, budget = blocks[number]
        squares = (points[:, dims] ** 2).sum(axis=1)
        counts, ties = np.zeros(len(ids), np.int64), [np.empty((0, 2), np.int64)]
        for rows in np.array_split(own, len(own) // 256 + 1):
            if not len(rows):
                continue
            apart = squares[rows][:, None] + squares[others] - 2 * points[rows][:, dims] @ points[others][:, dims].T
            row, column = np.nonzero(apart <= budget)
            row, column = rows[row], others[column]
            row, column = row[ids[row] != ids[column]], column[ids[row] != ids[column]]
            close = np.einsum("ij,ij->i", units[row], units[column]) >= cosine
            row, column = row[close], column[close]
            new = np.ones(len(row), bool)
            for before, room in blocks[:number]:
                new &= ((points[row][:, before] - points[column][:, before]) ** 2).sum(axis=1) > room
            row, column = row[new], column[new]
            np.add.at(counts, row, weight[column])
            # Tie each vector and its neighbours to the smallest of them: same components, fewer links.
            least = ids.copy()
            np.minimum.at(least, row, ids[column])
            pairs = np.vstack((np.stack((ids[column], least[row]), axis=1), np.stack((ids[row], least[row]), axis=1)))
            ties.append(np.unique(pairs, axis=0))
        found, linked = np.unique(np.concatenate(ties), axis=0), np.flatnonzero(counts)
        a = np.concatenate((found[:, 0], ids[linked]))
        b = np.concatenate((found[:, 1], ids[linked]))
        return pa.table({"a": a, "b": b, "n": np.concatenate((np.zeros(len(found), np.int64), counts[linked]))})

    return run


def link_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors (``vec_id``, ``label``, ``embedding``) of one label are linked from ``cosine`` on; the smallest
    ``vec_id`` of each component is kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()
    # Rows of an id with several vectors stay apart, since they are not neighbours of each other.
    several = usable.groupBy("vec_id").count().filter("count > 1").select("vec_id", F.col("vec_id").alias("apart"))
    usable = usable.join(several, "vec_id", "left")
    merged = usable.groupBy("label", "embedding", "apart").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
    size = F.size("embedding")
    merged = materialize(merged.select("*", size.alias("size"), F.xxhash64("label", size).alias("seed"), F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("hash")), "embedding_groups")
    split = np.empty(0, np.uint64)
    while True:
        filled = merged.mapInArrow(_place(cosine, split), "cell long, left long, homes long, places long")
        full = filled.groupBy("cell").agg(F.max("left").alias("left"), F.sum("homes").alias("homes"), F.sum("places").alias("places"))
        full = np.array(full.filter(F.col("places") > SHARE).collect(), np.int64).reshape(-1, 4)
        # Cutting copies vectors near the borders, so it pays from several tiles on.
        more = full[(full[:, 1] > 0) & (full[:, 2] > 0) & (full[:, 3] > 4 * SHARE), 0].view(np.uint64)
        if not len(more):
            break
        split = np.union1d(split, more)
    full = full[np.argsort(full[:, 0].copy().view(np.uint64))]
    placed = merged.mapInArrow(
        _place(cosine, split, full[:, 0].copy().view(np.uint64), -(-full[:, 2:].T // SHARE)),
        f"vec_id long, embedding {merged.schema['embedding'].dataType.simpleString()}, weight long, block long, cell long, part long, mine boolean",
    )
    links = materialize(placed.groupBy("cell", "part").applyInArrow(_link(cosine), "a long, b long, n long"), "embedding_links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    components = connected_components(links.filter("a != b").select("a", "b")).withColumnRenamed("node", "vec_id")
    found = counts.join(components, "vec_id", "full")
    equal = merged.filter("weight > 1").join(found, "vec_id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("all_n"), F.coalesce("component", "vec_id").alias("all_component")
    )
    equal = usable.filter("apart IS NULL").join(equal, ["label", "embedding"]).select("vec_id", "all_n", "all_component")
    return (
        vectors.select("vec_id").join(found, "vec_id", "left").join(equal, "vec_id", "left")
        .select("vec_id", F.coalesce("all_n", "n", F.lit(0).cast("long")).alias("n_links"), F.coalesce("all_component", "component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.98 or more within their label."""
    return link_embeddings(read_table(spark, root, "embeddings"))
