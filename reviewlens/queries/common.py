"""Shared loading helpers for the named jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import read_table, table_path
from reviewlens.sources.readers import read_raw_reviews

# Load time stamped on warehouse rows written by the named jobs.
LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def raw_reviews(spark: SparkSession, base: str) -> DataFrame:
    """store_reviews read with the declared raw schema."""
    return read_raw_reviews(spark, table_path(base, "store_reviews"))


def records(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """One row per fetched record (rows sharing ``ingest_seq`` are copies of
    one record), narrowed to ``cols`` before the copies are collapsed."""
    return raw_reviews(spark, base).select("ingest_seq", *cols).distinct()


def per_record(df: DataFrame) -> DataFrame:
    """One row per record from per-row results: rows sharing ``ingest_seq``
    are copies, so their results are equal. Collapsing after a row-local
    step shuffles only the (small) result columns, not the review text."""
    return df.distinct()


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)
