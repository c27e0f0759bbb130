"""Phrase counts against a plain greedy parse, and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa

from inkwell.llm.language_id import SLICE, document_languages, identify_languages, letters_of, phrase_counts


def test_phrase_counts_match_a_plain_parse():
    rng = np.random.default_rng(0)
    samples = tuple(bytes(rng.choice(list(alphabet), 300)) for alphabet in (b"abc ", b"bcd "))
    texts = ["".join(map(chr, rng.choice(list(b"abcde "), n))) for n in (0, 1, 5, 700, 1300)]
    letters, offsets = letters_of(pa.array(texts))

    def plain(text, sample):
        count = 0
        for at in range(0, len(text), SLICE):
            phrase = b""
            for byte in text[at : at + SLICE]:
                phrase += bytes([byte])
                if phrase not in sample:
                    count, phrase = count + 1, bytes([byte]) if bytes([byte]) in sample else b""
            count += 1
        return count

    expected = [[plain(letters[a:b].tobytes(), s) for s in samples] for a, b in zip(offsets[:-1], offsets[1:])]
    assert phrase_counts(letters, offsets, samples).tolist() == expected


def test_held_out_accuracy(spark, root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, root).collect()]
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 100 and np.mean([r.lang_pred == truth[r.doc_id] for r in tested]) > 0.95


def test_odd_texts(spark):
    """Made-up rows without letters, text, label or id."""
    rows = [(1, "der die das und ist nicht", "de"), (2, "the of and is not that", "en"), (3, "", "en"), (4, None, "en"), (5, "12 !?", None), (None, "the that", None), (6, "und nicht", None), (6, "und nicht", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, docs).collect()))
    assert got == [(0, "en"), (1, "de"), (2, "en"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (6, "de")]
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).collect() == []
