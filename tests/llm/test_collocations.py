"""Phrase counts and scores against a plain count."""

import re
from collections import Counter, defaultdict

import numpy as np

from inkwell.llm import collocations as C


def plain(rows, least=10, most=2000):
    """The same result from plain counters over ``(lang, text)`` rows."""
    counts, found = defaultdict(Counter), []
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        total = sum(c for p, c in count.items() if len(p) == 1)
        kept = {p: c for p, c in count.items() if len(p) > 1 and c >= least}
        longer = Counter()
        for p, c in kept.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer[part], c)
        scored = []
        for p, a in kept.items():
            if 100 * longer[p] < 50 * a:
                score, _, left, right = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


def test_documents_match_a_plain_count(spark, root):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in C.document_collocations(spark, root).collect()) == plain(rows)


def test_odd_rows_and_clashing_columns(spark):
    """Made-up texts with breaks, odd spaces, other scripts and repeats."""
    texts = [("en", "New York, new york\tCity. New  York!\nnew\x0cyork " * 6), (None, "Ünder Äther ünder " * 9), ("en", None), ("en", ""), ("en", " .,\n"),
             ("de", "a a a a a a a a a a a a a"), ("en", "x" * 3000), ("de", "a " * 40 + "b")]
    docs = spark.createDataFrame([(*t, 1, "p", 2) for t in texts * 2], "lang string, text string, range long, phrase string, count int")
    assert sorted(tuple(r) for r in C.collocations(docs).collect()) == plain(texts * 2)
    assert C.collocations(docs.limit(0)).collect() == []


def test_ranges_and_blocks_do_not_change_counts(monkeypatch):
    """Cut one text into many ranges and small blocks; the united transducers give its plain counts."""
    rng = np.random.default_rng(3)
    text = " ".join(rng.choice(["a", "b", "c", "dd", "e.", "f"], 5000, p=[0.5, 0.2, 0.1, 0.1, 0.05, 0.05]))
    data = np.frombuffer(text.encode(), np.uint8)
    monkeypatch.setattr(C, "BLOCK_WORDS", 700)
    hashes, _, _, joined = C.words_of(data, np.array([0, len(data)]))
    all_triples = sorted(set(zip(*(x.tolist() for x in C.triples(hashes.astype(np.int64), joined)))))
    bounds = np.array(all_triples[5::9], np.uint64)
    ranges = defaultdict(list)
    for row in C.shard_transducers("en", data, np.array([0, len(data)]), bounds):
        ranges[row["range"]].append(row)
    assert len(ranges) > 5
    import pyarrow as pa

    found = Counter()
    for rows in ranges.values():
        for batch in C._united(1)((), iter([pa.RecordBatch.from_pylist(rows, C._SHARD)])):
            for row in batch.to_pylist():
                found[row["size"], row["phrase"]] += row["count"]
    expected = Counter({(0, ""): len(hashes)})
    for piece in text.split("."):
        words = piece.split()
        expected.update((n, " ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert found == expected
