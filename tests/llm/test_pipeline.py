"""The corpus pipeline keeps what it should and packs all of it."""

from corpus_pipeline import STAGES
from inkwell.session import materialize


def test_stages(spark, small_root, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0] and counts[2] < counts[1] and counts[-1] > counts[0] // 3
    packed = STAGES[-1][1](spark, docs, root).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_and_empty_documents(spark, root):
    """Made-up rows: nulls, repeats and blanks pass through every stage."""
    rows = [(1, "a b c d e f g", "en", "s", 13), (1, "a b c d e f g", "en", "s", 13), (None, "x", None, None, None), (2, None, "en", "s", 0), (3, "", None, "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in STAGES:
            assert stage(spark, docs, root).count() <= max(docs.count(), 1)
