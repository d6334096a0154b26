"""Shards that all match the mixture of a corpus.

Rows are shuffled within each stratum (source) by a seeded hash, each gets its
fractional rank there, and all rows are ordered by that rank. Any contiguous
cut of this order holds every stratum in its overall proportion, so equal cuts
give shards of equal row counts and equal mixtures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import new_work_dir

# Rows ranked together in one window; larger tables get more buckets.
BUCKET_ROWS = 20_000


def interleaved_shards(df: DataFrame, key: str, stratum: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within
    the shard) to each row of ``df``.

    Shard sizes differ by at most one row. Within a shard the number of rows
    of a stratum is its overall share, give or take one. ``key`` should be
    unique: rows that share it are told apart arbitrarily. A null stratum is a
    stratum of its own; an empty table stays empty. Strata are ranked in hash
    buckets of bounded size, so one that holds most rows spreads over many
    tasks. ``df`` is read twice and then written once, without any further
    column being needed: pass only the columns that the result shall keep.
    """
    work = new_work_dir(df.sparkSession, "shards")
    clash = {"_hash", "_bucket", "_stratum", "_before", "_total", "_rank", "shard", "slot"} & {c.lower() for c in df.columns}
    if clash:
        raise ValueError(f"rename the columns {sorted(clash)} before sharding")
    rows = df.count()
    buckets = max(1, -(-rows // BUCKET_ROWS))
    hashed = (df.withColumn("_stratum", F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")))
              .withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key)))
              .withColumn("_bucket", F.pmod(F.shiftright("_hash", 16), F.lit(buckets))))

    # Where each bucket of a stratum starts in the stratum's shuffled order.
    stratum_window = Window.partitionBy("_stratum")
    starts = (hashed.groupBy("_stratum", "_bucket").agg(F.count("*").alias("_n"))
              .select("_stratum", "_bucket", F.sum("_n").over(stratum_window).alias("_total"),
                      (F.sum("_n").over(stratum_window.orderBy("_bucket")) - F.col("_n")).alias("_before")))
    within = Window.partitionBy("_stratum", "_bucket").orderBy("_hash", key)
    ranked = (hashed.join(starts, ["_stratum", "_bucket"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(within)))

    # The fractional rank (rank - 1/2) / total, cut into buckets again.
    odd = 2 * F.col("_rank") - 1
    placed = (ranked.withColumn("_bucket", _div(odd * buckets, 2 * F.col("_total")))
              .withColumn("_before", odd / (2 * F.col("_total")))
              .drop("_stratum", "_total", "_rank"))
    placed.write.parquet(work)
    placed = df.sparkSession.read.parquet(work)
    offsets = (placed.groupBy("_bucket").agg(F.count("*").alias("_n"))
               .select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset")))
    order = Window.partitionBy("_bucket").orderBy("_before", "_hash", key)
    place = placed.join(offsets, "_bucket").withColumn("_rank", F.col("_offset") + F.row_number().over(order) - 1)
    shard = _div(F.col("_rank") * shards, F.lit(max(rows, 1)))
    first = _div(shard * rows + shards - 1, F.lit(shards))
    return place.select(*df.columns, shard.cast("int").alias("shard"), (F.col("_rank") - first).alias("slot"))


def _div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs."""
    return F.call_function("div", a.cast("long"), b.cast("long"))
