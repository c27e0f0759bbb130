"""Session helpers: table loading and the shared working folder.

Jobs that must write side outputs (quarantine files, predictions, stored
feature tables) or cut lineage write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none, because side outputs written to a
    machine-local folder would be lost with the executor that wrote them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write side outputs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/inkwell/{job}/{uuid.uuid4().hex}"


class persisted:
    """Keep ``df`` cached (memory, spilling to disk) for the duration of a ``with`` block.

    Used by jobs that read the same derived rows several times (fit, then
    transform, then write).  Lost cache blocks are recomputed from lineage,
    so a lost executor costs time, not correctness.
    """

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        from pyspark import StorageLevel

        return self.df.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage before iterative work (tuning, repeated fits) and lets
    the read-back split follow the data size rather than the shuffle setting
    of the plan that produced it.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
