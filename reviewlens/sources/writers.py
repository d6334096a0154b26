"""Writers: per-app review exports, persisted tables and warehouse tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.schemas import EXPORT_HEADERS, SCORED_FILE_REVIEW, WAREHOUSE_BANKS, WAREHOUSE_REVIEWS
from reviewlens.sources.readers import CSV_OPTIONS, CSV_READ_OPTIONS

APP_COLUMN = "app"


def write_reviews_by_app(df: DataFrame, path: str, bank="bank", fmt: str = "csv") -> DataFrame:
    """Write reviews as one folder per app, named by the app name with every
    non-letter, non-digit character as '_'.

    Rows are rebalanced by app, so a large app is spread over several files
    and tasks. They are written to a folder of this run inside ``path`` first
    and then moved, so readers see whole files only. An app without rows gets
    no folder and empty input writes nothing. Returns one row per folder and
    bank with the number of rows written.
    """
    spark = df.sparkSession
    slugged = df.withColumn(APP_COLUMN, tx.file_slug(bank))
    headers = {v: k for k, v in EXPORT_HEADERS.items()} if fmt == "csv" else {}
    out = slugged.select(*[F.col(c).alias(headers.get(c, c)) for c in slugged.columns])
    options = CSV_OPTIONS if fmt == "csv" else {}
    staged = os.path.join(path, f"_writing-{uuid.uuid4().hex[:12]}")
    (out.hint("rebalance", APP_COLUMN).write.partitionBy(APP_COLUMN).options(**options).format(fmt).save(staged))
    reader = spark.read.schema(out.schema).options(**(CSV_READ_OPTIONS if fmt == "csv" else {})).format(fmt)
    written = (reader.load(staged).groupBy(F.col(APP_COLUMN).alias("folder"), F.col(headers.get(bank, bank)).alias(bank))
               .agg(F.count(F.lit(1)).alias("reviews")))
    counts = spark.createDataFrame(written.collect(), written.schema)  # one row per app
    fs, staged_path = hadoop_path(spark, staged)
    join = spark._jvm.org.apache.hadoop.fs.Path
    for folder in fs.listStatus(staged_path):
        name = folder.getPath().getName()
        if name.startswith(f"{APP_COLUMN}="):
            target = join(path, name.removeprefix(f"{APP_COLUMN}="))
            fs.mkdirs(target)
            for file in fs.listStatus(folder.getPath()):
                fs.rename(file.getPath(), join(target, file.getPath().getName()))
    fs.delete(staged_path, True)
    return counts


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, the same from every working directory."""
    fs, found = hadoop_path(spark, path)
    return fs.makeQualified(found).toString()


def app_folder(path: str, slug: str) -> str:
    """The folder that holds one app's written reviews."""
    return os.path.join(path, slug)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Persist a table: Parquet between this engine's stages, header CSV for
    exchange with other tools."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)


def read_scored_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table`` with scored-review types."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.options(**CSV_READ_OPTIONS).schema(SCORED_FILE_REVIEW).csv(path)


def _ddl(columns) -> str:
    return ", ".join(f"{name} {typ}{'' if nullable else ' NOT NULL'}" for name, typ, nullable in columns)


def warehouse_database(spark: SparkSession, path: str) -> str:
    """Session-catalog database name for a warehouse folder (one per folder,
    whatever the working directory)."""
    return "warehouse_" + hashlib.sha1(qualified_path(spark, path).encode()).hexdigest()[:12]


def create_warehouse(spark: SparkSession, path: str) -> str:
    """Create the ``banks`` and ``reviews`` tables at ``path`` when absent,
    with their column types, length limits and not-null columns. Returns the
    database that names them."""
    db = warehouse_database(spark, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{path}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.banks ({_ddl(WAREHOUSE_BANKS)}) USING parquet "
              f"LOCATION '{os.path.join(path, 'banks')}'")
    # Reviews are partitioned by load, so one load can be replaced as a whole.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.reviews ({_ddl(WAREHOUSE_REVIEWS)}, load_id STRING) "
              f"USING parquet PARTITIONED BY (load_id) LOCATION '{os.path.join(path, 'reviews')}'")
    fs, reviews = hadoop_path(spark, os.path.join(path, "reviews"))
    fs.mkdirs(reviews)
    spark.catalog.recoverPartitions(f"{db}.reviews")  # loads that other sessions wrote
    return db
