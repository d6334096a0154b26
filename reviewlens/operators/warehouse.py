"""Warehouse shaping: bank dimension upserts, bank keys and review fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_COUNTRY = "Ethiopia"
DEFAULT_SOURCE = "google_play"

# Length limits of the warehouse review table's text columns.
REVIEW_LIMITS = {"sentiment_label": 20, "source": 50}
BANK_LIMITS = {"name": 100, "country": 50, "website": 200}


def upsert_banks(banks: DataFrame, reviews: DataFrame, load_time: dt.datetime,
                 country: str = DEFAULT_COUNTRY, website: str | None = None,
                 bank="bank") -> DataFrame:
    """The bank table after get-or-create by exact name.

    Existing rows never change. Each review bank name without an exact match
    gets a new row with id = largest existing id + its position among the new
    names in code-point order. Idempotent: a second run adds nothing.
    """
    names = reviews.select(F.col(bank).alias("name")).filter(F.col("name").isNotNull()).distinct()
    new = names.join(banks.select("name"), "name", "left_anti")
    base = banks.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    ts = F.lit(load_time).cast("timestamp_ntz")
    created = new.select(
        (base + F.row_number().over(Window.orderBy("name"))).cast("long").alias("id"),
        "name",
        F.lit(country).alias("country"),
        F.lit(website).cast("string").alias("website"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    return banks.select(*created.columns).unionByName(created)


def bank_keys(banks: DataFrame) -> DataFrame:
    """Name to key; where names repeat, the smallest id."""
    return banks.groupBy("name").agg(F.min("id").alias("bank_id"))


def attach_bank_id(df: DataFrame, banks: DataFrame, bank="bank") -> DataFrame:
    """Resolve each bank name to its key (inner join on the exact name)."""
    keys = bank_keys(banks).withColumnRenamed("name", bank)
    return df.join(keys, bank, "inner")


def merged_bank_ids(banks: DataFrame) -> DataFrame:
    """``id`` and ``kept_id`` of every bank: the smallest id among the banks whose
    names have the same letters and digits, whatever their case and what stands
    between them. A name without any is like no other."""
    letters = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{Nd}]", "")
    kept = Window.partitionBy(F.when(letters != "", letters).otherwise(F.concat(F.lit(" "), F.col("id").cast("string"))))
    return banks.select("id", F.min("id").over(kept).alias("kept_id"))


def to_review_facts(df: DataFrame, banks: DataFrame, load_time: dt.datetime,
                    id_base: int | F.Column = 0) -> DataFrame:
    """Warehouse review fact rows for reviews with a known bank.

    ``id`` is ``id_base`` plus Spark's partition-qualified row id, unique
    within the load; pass the table's current largest id as the base to keep
    ids unique across loads. Absent rating or score columns give null, an
    absent source column gives 'google_play'.
    """
    cols = set(df.columns)

    def opt(name, typ, default=None):
        return (F.col(name) if name in cols else F.lit(default)).cast(typ).alias(name)

    ts = F.lit(load_time).cast("timestamp_ntz")
    keyed = attach_bank_id(df.filter(F.col("bank").isNotNull()), banks)
    return keyed.select(
        (F.lit(id_base).cast("long") + F.monotonically_increasing_id() + 1).alias("id"),
        F.col("bank_id").cast("long"),
        F.col("review_text").cast("string"),
        opt("rating", "double"),
        opt("sentiment_score", "double"),
        opt("sentiment_label", "string"),
        opt("source", "string", DEFAULT_SOURCE),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def row_problems(bank="bank") -> F.Column:
    """Why a scored review row cannot be loaded, or null when it can."""
    checks = [
        (F.col(bank).isNull(), "bank is null"),
        (F.length(bank) > BANK_LIMITS["name"], "bank too long"),
        (F.col("review_text").isNull(), "review_text is null"),
        (F.length("sentiment_label") > REVIEW_LIMITS["sentiment_label"], "sentiment_label too long"),
        (F.length("source") > REVIEW_LIMITS["source"], "source too long"),
    ]
    reasons = F.array(*[F.when(c, F.lit(msg)) for c, msg in checks])
    return F.array_join(F.filter(reasons, lambda r: r.isNotNull()), "; ")


def split_load_units(df: DataFrame, unit="file_name") -> tuple[DataFrame, DataFrame]:
    """Split scored reviews into rows of acceptable files and a report of
    rejected files: a file with any unloadable row loads nothing."""
    flagged = df.withColumn("_problem", row_problems())
    rejected = (flagged.filter(F.col("_problem") != "")
                       .groupBy(unit)
                       .agg(F.count(F.lit(1)).alias("bad_rows"),
                            F.array_sort(F.collect_set("_problem")).alias("problems")))
    accepted = df.join(rejected.select(unit), unit, "left_anti")
    return accepted, rejected
