"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of the input tables.  All
but the last return the columns of ``documents``.  :func:`run` writes each stage's result to the shared
folder and reads it back for the next, so a failure repeats one stage and not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.decontamination import drop_contaminated
from inkwell.llm.minhash_dedup import near_duplicates
from inkwell.llm.packing import pack_documents
from inkwell.llm.quality import keep_good
from inkwell.llm.suffix_dedup import without_repeats
from inkwell.session import materialize, read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows without an id stay."""
    return docs.join(near_duplicates(docs).filter("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that an earlier document already has, and count characters anew."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_copies),
    ("repeated_text", cut_repeated_text),
    ("benchmark", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
