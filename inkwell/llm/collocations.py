"""Find phrases whose words stand together far more often than chance has it, for each language.

Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line ends, and split into words at spaces and tabs.
A phrase of two or three words scores by how its count compares with the counts of the two parts it can be cut
into; phrases that mostly occur inside a longer one are left out.

Method: each shard of text sorts its word triples and turns them into an acyclic transducer from phrases to
counts: prefixes share their first arcs, and prefixes that go on alike share one state.  Every word begins one
triple (shorter where a piece of text ends), so the count of a shorter phrase is the sum over the range of
triples that it begins.  The transducers are cut at common phrases, which a sample of the text spreads evenly,
so that a frequent word or pair is spread over several ranges.  For each range the transducers of all shards are
united and their weights summed.  What remains are counted phrases as a table; there the parts of a phrase are
looked up by composition, that is, by joining the table with itself on the part.

All texts count whole and in full.  Words are told apart by 63-bit hashes.  Edge cases: null text is empty; rows
without ``lang`` form the language ``und``; repeated rows count each; an empty table gives an empty result; other
columns play no part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.llm.tokens import BYTE_VALUES, LOWER, flat_texts, slabs, slice_hashes
from inkwell.session import materialize, read_table

#: Bytes that end a word, and those that end a phrase as well.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
#: Bytes of text in a shard, words sorted at once (their ids fit 21 bits), and bytes of text for each range of phrases.
SHARD_BYTES, BLOCK_WORDS, RANGE_BYTES = 1 << 22, (1 << 21) - 8, 1 << 23
#: Samples that decide where a range ends, and the bytes read for each.
SAMPLES, SAMPLE_BYTES = 32, 256


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in lower-cased ``data``, and whether the phrase goes on after it."""
    hashes, starts, ends, joined = [], [], [], []
    for first, last in slabs(offsets, 1 << 20):
        low = offsets[first]
        text = data[low : offsets[last]]
        inside = np.concatenate(([False], ~GAPS[text], [False]))
        heads = np.zeros(len(text) + 1, bool)
        heads[offsets[first : last + 1] - low] = True  # words end with their document
        edge = inside[1:] & (~inside[:-1] | heads)
        tail = inside[:-1] & (~inside[1:] | heads)
        begin, end = np.flatnonzero(edge), np.flatnonzero(tail)
        hashes.append(slice_hashes(BYTE_VALUES[text], begin, end) >> np.uint64(1))
        starts.append(begin + low)
        ends.append(end + low)
        # A phrase ends where a break or a new document lies between two words.
        breaks = np.cumsum(np.concatenate(([False], BREAKS[text])), dtype=np.int32)
        document = np.cumsum(heads, dtype=np.int32)
        on = np.zeros(len(begin), bool)
        on[:-1] = (breaks[end[:-1]] == breaks[begin[1:]]) & (document[begin[:-1]] == document[begin[1:]])
        joined.append(on)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends), np.concatenate(joined)


def triples(ids: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word with the two that follow it; 0 where the phrase ends before."""
    second, third = np.zeros_like(ids), np.zeros_like(ids)
    second[:-1] = np.where(joined[:-1], ids[1:], 0)
    third[:-1] = np.where(joined[:-1], second[1:], 0)
    return ids, second, third


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where equal neighbours in ``keys`` begin."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.int64)


def transducer(first: np.ndarray, second: np.ndarray, third: np.ndarray, weight: np.ndarray) -> dict[str, bytes]:
    """Sorted distinct triples of small ids and their counts as arcs of an acyclic transducer.

    ``first``: a word and the number of its arcs; ``second``: a word and the state it leads to; a state is a
    number of arcs in ``third``, each with a word and a count.  Pairs that go on alike lead to the same state.
    """
    pairs = _runs(first << 32 | second)
    ends = np.append(pairs[1:], len(first))
    alike = slice_hashes((third << 40 | weight).astype(np.uint64), pairs, ends)
    _, shown, state = np.unique(alike, return_index=True, return_inverse=True)
    sizes = (ends - pairs)[shown]
    arcs = np.repeat(pairs[shown] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
    heads = _runs(first[pairs])
    fan = np.diff(np.append(heads, len(pairs)))
    parts = {"first": (first[pairs][heads], fan), "second": (second[pairs], state), "states": (sizes,), "third": (third[arcs],), "weight": (weight[arcs],)}
    return {name: np.concatenate(values).astype("<u4").tobytes() for name, values in parts.items()}


def expanded(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The triples and counts that a transducer accepts, in order."""
    first, second, sizes, third, weight = (np.frombuffer(row[n], "<u4").astype(np.int64) for n in ("first", "second", "states", "third", "weight"))
    (first, fan), (second, state) = np.split(first, 2), np.split(second, 2)
    starts = np.append(0, np.cumsum(sizes))[state]
    many = sizes[state]
    arcs = np.repeat(starts - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
    return np.repeat(np.repeat(first, fan), many), np.repeat(second, many), third[arcs], weight[arcs]


def _place(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Packed ids of the least triple at or after each bound; ``words`` holds the sorted hashes that ids count from 1."""
    key, exact = np.zeros(len(bounds), np.int64), np.ones(len(bounds), bool)
    for column in bounds.T:
        at = np.searchsorted(words, column)
        here = np.where(column == 0, 0, at + 1)
        key = key << 21 | np.where(exact, here, 0)
        exact &= (column == 0) | (words[np.minimum(at, len(words) - 1)] == column)
    return key


SHARD_TYPE = "lang string, range int, words binary, first binary, second binary, states binary, third binary, weight binary"
_SHARD = pa.schema([("lang", pa.string()), ("range", pa.int32()), *[(n, pa.binary()) for n in ("words", "first", "second", "states", "third", "weight")]])


def shard_transducers(lang: str, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> Iterator[dict]:
    """Count transducers of one shard of text, one for each range of phrases that occurs."""
    data = LOWER[data]
    hashes, starts, ends, joined = words_of(data, offsets)
    for low in range(0, len(hashes), BLOCK_WORDS):
        own = slice(low, low + BLOCK_WORDS + 2)  # the last words need the two that follow
        words, shown, ids = np.unique(hashes[own], return_index=True, return_inverse=True)
        first, second, third = (x[:BLOCK_WORDS] for x in triples(ids.astype(np.int64) + 1, joined[own]))
        keys = np.sort(first << 42 | second << 21 | third)
        runs = _runs(keys)
        weight, keys = np.diff(np.append(runs, len(keys))), keys[runs]
        cuts = [0, *np.searchsorted(keys, _place(words, bounds)).tolist(), len(keys)]
        for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                parts = np.stack((keys[a:b] >> 42, keys[a:b] >> 21 & 0x1FFFFF, keys[a:b] & 0x1FFFFF))
                used = np.zeros(len(words) + 1, bool)
                used[parts] = True
                used[0] = False
                new = np.cumsum(used)
                new[0] = 0
                at = shown[np.flatnonzero(used) - 1] + low
                text = b"\n".join(data[s:e].tobytes() for s, e in zip(starts[at].tolist(), ends[at].tolist()))
                yield {"lang": lang, "range": number, "words": text} | transducer(*new[parts], weight[a:b])


def _shards(bounds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), defaultdict(int)

        def emptied(lang: str) -> Iterator[pa.RecordBatch]:
            data, offsets = flat_texts(pa.chunked_array(held.pop(lang)))
            size.pop(lang)
            for row in shard_transducers(lang, data, offsets, bounds):
                yield pa.RecordBatch.from_pylist([row], _SHARD)

        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"].cast(pa.large_string())
                ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
                for first, last in slabs(ends, SHARD_BYTES // 4):
                    held[lang].append(texts.slice(first, last - first))
                    size[lang] += int(ends[last] - ends[first])
                    if size[lang] >= SHARD_BYTES:
                        yield from emptied(lang)
            while sum(size.values()) >= 2 * SHARD_BYTES:
                yield from emptied(max(size, key=size.get))
        for lang in list(held):
            yield from emptied(lang)

    return run


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A triple of word hashes from every so many bytes of text."""
    passed = RANGE_BYTES // SAMPLES // 2
    for batch in batches:
        data, offsets = flat_texts(batch["text"])
        step = RANGE_BYTES // SAMPLES
        at = np.arange(-passed % step, len(data), step)
        passed += len(data)
        stop = np.minimum(at + SAMPLE_BYTES, offsets[np.searchsorted(offsets, at, "right")])
        found = []
        for a, b in zip(at.tolist(), stop.tolist()):
            hashes, _, _, joined = words_of(LOWER[data[a:b]], np.array([0, b - a]))
            if len(hashes) > 1:  # the first word may be cut
                found.append([int(x[1]) for x in triples(hashes.astype(np.int64), joined)])
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["a", "b", "c"])


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passed = SAMPLES // 2
    for batch in batches:
        yield batch.take(pa.array(range(-passed % SAMPLES, batch.num_rows, SAMPLES), pa.int64()))
        passed += batch.num_rows


def range_bounds(docs: DataFrame) -> np.ndarray:
    """Triples of word hashes that cut the sorted phrases into ranges of about equal weight.

    The driver holds 24 bytes for each ``RANGE_BYTES`` of text.
    """
    sampled = docs.select("text").mapInArrow(_sampled, "a long, b long, c long")
    rows = sampled.repartitionByRange("a", "b", "c").sortWithinPartitions("a", "b", "c").mapInArrow(_thinned, "a long, b long, c long")
    return np.array(sorted({tuple(r) for r in rows.collect()}), np.uint64).reshape(-1, 3)


COUNT_TYPE = "lang string, size int, phrase string, count long"
_COUNT = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("count", pa.int64())])


def _united(least: int):
    """Unite the transducers of one language and range, and list its phrases that occur ``least`` times or more.

    The first and last words and pairs may go on in the next range, so they are listed whatever their count.
    A row without words holds the number of all words.
    """

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        lang = rows[0]["lang"]
        hashes = []
        for row in rows:
            data = np.frombuffer(row["words"], np.uint8)
            ends = np.append(np.flatnonzero(data == 10), len(data))
            hashes.append(slice_hashes(BYTE_VALUES[data], np.append(0, ends[:-1] + 1), ends))
        merged, shown, ids = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        size, at, parts = len(merged) + 1, 0, []
        for row, own in zip(rows, hashes):
            new = np.append(0, ids[at : at + len(own)] + 1)
            at += len(own)
            first, second, third, weight = expanded(row)
            parts.append((new[first] * size + new[second], new[third], weight))
            row.update(first=None, second=None, third=None, weight=None)
        pair, third, weight = (np.concatenate(x) for x in zip(*parts))
        del parts
        pairs, rank = np.unique(pair, return_inverse=True)
        keys = rank * size + third
        del pair, third, rank
        order = np.argsort(keys)
        keys, weight = keys[order], weight[order]
        runs = _runs(keys)
        keys, weight = keys[runs], _sums(weight, runs)
        starts = np.append(0, np.cumsum([len(h) for h in hashes]))
        texts: dict[int, list[str]] = {}

        def word(i: int) -> str:
            place = int(shown[i - 1])
            row = int(np.searchsorted(starts, place, "right")) - 1
            if row not in texts:
                texts[row] = rows[row]["words"].decode().split("\n")
            return texts[row][place - int(starts[row])]

        found = [(lang, 0, "", int(weight.sum()))]
        levels = ((1, pairs[keys // size] // size), (2, pairs[keys // size]), (3, keys))
        for length, prefix in levels:
            heads = _runs(prefix)
            counts = _sums(weight, heads)
            often = counts >= least
            if length < 3:
                often[[0, -1]] = True
            ends = prefix[heads] % size if length > 1 else np.ones(len(heads))
            for i in np.flatnonzero(often & (ends > 0)).tolist():
                key = int(keys[heads[i]])
                both = int(pairs[key // size])
                found.append((lang, length, " ".join(word(w) for w in (both // size, both % size, key % size)[:length]), int(counts[i])))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _COUNT.types)], schema=_COUNT)

    return run


def count_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """``(lang, size, phrase, count)`` of all phrases of 1 to 3 words that occur ``least`` times or more.

    The row of size 0 holds the number of words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text IS NOT NULL")
    shards = texts.mapInArrow(_shards(range_bounds(texts)), SHARD_TYPE)
    listed = shards.groupBy("lang", "range").applyInArrow(_united(least), COUNT_TYPE)
    return listed.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count")).filter((F.col("count") >= least) | (F.col("size") == 0))


def score_phrases(counts: DataFrame, inside: int = 50) -> DataFrame:
    """Score the phrases of two and three words in ``counts`` by their weakest cut.

    A phrase is left out if one longer phrase holds ``inside`` percent of its occurrences or more.
    """
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 1").select("lang", "phrase", F.col("count").alias("a"), "size", words.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = phrases.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    table = counts.filter("size BETWEEN 1 AND 2")
    left = table.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = table.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    exact = {n: F.col(n).cast("decimal(15,0)") for n in "alr"}  # products take up to 36 digits
    composed = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("x", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn(
        "y", exact["l"] * exact["r"])
    weakest = composed.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("x div y").alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.filter("size = 3").select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return weakest.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a"))
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, most: int = 2000, least: int = 10) -> DataFrame:
    """The ``most`` best phrases of each language of ``(lang, text)``, with their counts and scores."""
    counts = materialize(count_phrases(docs, least), "phrase_counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(counts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    words = counts.filter("size = 0").select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language in ``documents``."""
    return collocations(read_table(spark, root, "documents"))
