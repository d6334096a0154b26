"""Session helpers: table loading, shared work folders and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def table_path(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables and outputs.

    This is ``spark.checkpoint.dir`` as the cluster names it. Only a local
    session without one gets a fresh private folder, so that tests run out of
    the box; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    For tables that several later steps read: they are computed once, their
    true size is known to the optimizer, lineage ends here, and nothing stays
    cached once a result has been used."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(scan: DataFrame) -> DataFrame:
    """Spread a freshly read table over at least the default parallelism
    before CPU-heavy row work (tokenizing, scoring, model inference).

    Large tables already arrive in many file splits and pass through
    unchanged; a small one stored as one file would otherwise be processed by
    a single task. Call it on a scan, not on a plan with a shuffle: counting
    the partitions of such a plan would run the shuffle.
    """
    n = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(n) if scan.rdd.getNumPartitions() < n else scan


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a parameter table to the driver, refusing one above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; pass a smaller table")
    return rows
