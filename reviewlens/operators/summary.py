"""Aggregates over reviews: sentiment summaries, counts, shares, box-plot and
trend figures, bias checks and word counts.

All are single ``groupBy`` aggregations (partial aggregation on the map side,
then one shuffle of the partial results) or small follow-ups on their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators.sentiment import NEGATIVE, POSITIVE
from reviewlens.session import materialize


def _sentiment_aggs(score="sentiment_score", label="sentiment_label") -> list[Column]:
    s = F.col(score)
    return [
        F.count(s).alias("review_count"),
        F.avg(s).alias("mean_sentiment"),
        F.stddev_samp(s).alias("std_sentiment"),
        F.min(s).alias("min_sentiment"),
        F.max(s).alias("max_sentiment"),
        (F.lit(100.0) * F.count_if(F.col(label) == POSITIVE) / F.count(F.lit(1)))
        .alias("percent_positive"),
    ]


def sentiment_summary(df: DataFrame, by=("bank", "rating"),
                      score="sentiment_score", label="sentiment_label") -> DataFrame:
    """Per group: scores counted, mean, sample std (null under two), min, max,
    and the percentage of rows labelled POSITIVE. Rows with a null bank are left out."""
    by = list(by)
    return (df.filter(F.col("bank").isNotNull())
              .groupBy(*by)
              .agg(*_sentiment_aggs(score, label)))


def review_counts(df: DataFrame, by="app_name") -> DataFrame:
    """Records per app plus one total row (app null), before deduplication."""
    return (df.rollup(by)
              .agg(F.count(F.lit(1)).alias("reviews"), F.grouping_id().alias("_total"))
              .select(F.when(F.col("_total") == 0, F.col(by)).alias(by), "reviews"))


def dedupe_report(df: DataFrame, app="app_id", key="reviewId", seq="ingest_seq") -> DataFrame:
    """Per app: raw records, records kept by deduplication (null ids as one),
    records removed, and whole-row copies (records sharing a fetch sequence)."""
    kept = F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))
    return (df.groupBy(app)
              .agg(F.count(F.lit(1)).alias("raw_rows"),
                   kept.cast("long").alias("kept_rows"),
                   F.count_distinct(F.col(seq)).alias("_distinct_rows"))
              .select(app, "raw_rows", "kept_rows",
                      (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"),
                      (F.col("raw_rows") - F.col("_distinct_rows")).alias("copy_rows")))


def bank_sentiment(df: DataFrame, score="sentiment_score") -> DataFrame:
    """Mean signed score per bank, with the number of scores."""
    return (df.filter(F.col("bank").isNotNull())
              .groupBy("bank")
              .agg(F.count(score).alias("review_count"), F.avg(score).alias("mean_sentiment")))


def best_bank(df: DataFrame, score="sentiment_score") -> DataFrame:
    """The bank with the highest mean score; ties go to the smallest name."""
    return (bank_sentiment(df, score)
            .filter(F.col("mean_sentiment").isNotNull())
            .orderBy(F.round("mean_sentiment", 12).desc(), F.col("bank").asc())
            .limit(1)
            .select("bank", "mean_sentiment"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of each non-null value of ``column``; shares sum to 1.
    The share divides by a total over the grouped rows, one per value."""
    counts = (df.filter(F.col(column).isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias("reviews")))
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))


def _nonempty_length(text: str) -> Column:
    t = F.col(text)
    return F.when(t.isNotNull() & (t != ""), F.length(t))


def mean_review_length(df: DataFrame, text="review_text") -> DataFrame:
    """Mean length in code points of non-empty texts, and how many there are."""
    n = _nonempty_length(text)
    return df.agg(F.count(n).alias("reviews"), F.avg(n).alias("mean_length"))


def rating_distribution(df: DataFrame) -> DataFrame:
    """Reviews per bank and star rating (rating 0 is its own value)."""
    return (df.filter(F.col("bank").isNotNull())
              .groupBy("bank", "rating").agg(F.count(F.lit(1)).alias("reviews")))


def sentiment_trend(df: DataFrame, z: float = 1.96, score="sentiment_score") -> DataFrame:
    """Mean score per bank and rating with a normal 95% confidence band."""
    s = F.col(score)
    g = (df.filter(F.col("bank").isNotNull() & s.isNotNull())
           .groupBy("bank", "rating")
           .agg(F.count(s).alias("n"), F.avg(s).alias("mean_sentiment"), F.stddev_samp(s).alias("_sd")))
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return g.select("bank", "rating", "n", "mean_sentiment",
                    F.when(ok, F.col("mean_sentiment") - half).alias("ci_low"),
                    F.when(ok, F.col("mean_sentiment") + half).alias("ci_high"))


def sentiment_box_stats(df: DataFrame, by="bank", score="sentiment_score",
                        range_partitions: int | None = None) -> DataFrame:
    """Exact box-plot figures per bank: linear-interpolated quartiles at
    position p * (n - 1), whiskers at the furthest scores within 1.5 IQR of
    the quartiles, and the number of scores outside them.

    Ranks come from a distributed sort: distinct (bank, score) counts are
    range-partitioned, so a bank with billions of scores is spread over many
    tasks; per-partition totals (one row per partition and bank) give each
    partition's rank offset, and a running sum inside each partition gives
    every value its rank range. No task holds a whole bank.
    """
    spark = df.sparkSession
    parts = range_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = F.col(score)
    vals = (df.filter(F.col(by).isNotNull() & s.isNotNull())
              .groupBy(by, score).agg(F.count(F.lit(1)).alias("_cnt")))
    # Written once, so the partition ids (from one sampling of the range
    # bounds) are the same for the offsets and for the ranked rows.
    ranged = materialize(vals.repartitionByRange(parts, by, score)
                         .withColumn("_part", F.spark_partition_id()), "score-ranges")
    part_tot = ranged.groupBy(by, "_part").agg(F.sum("_cnt").alias("_pc"))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part_tot
               .withColumn("_before", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
               .withColumn("n", F.sum("_pc").over(Window.partitionBy(by)))
               .select(by, "_part", "_before", "n"))
    running = Window.partitionBy(by, "_part").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    ranks = (ranged.join(offsets, [by, "_part"])
             .withColumn("_end", F.col("_before") + F.sum("_cnt").over(running))
             .withColumn("_start", F.col("_end") - F.col("_cnt")))

    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    aggs = [F.first("n").alias("n")]
    for name, p in quantiles.items():
        pos = F.lit(p) * (F.col("n") - 1)
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covered = (F.col("_start") <= r) & (r < F.col("_end"))
            aggs.append(F.max(F.when(covered, s)).alias(f"_{name}_{side}"))
    at_ranks = ranks.groupBy(by).agg(*aggs)
    cols = [by, "n"]
    for name, p in quantiles.items():
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo + (hi - lo) * frac).alias(name))
    quart = at_ranks.select(*cols).withColumn("iqr", F.col("q3") - F.col("q1"))

    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (ranged.join(quart, by)
                .groupBy(by)
                .agg(F.min(F.when(s >= low, s)).alias("lower_whisker"),
                     F.max(F.when(s <= high, s)).alias("upper_whisker"),
                     F.sum(F.when((s < low) | (s > high), F.col("_cnt")).otherwise(0))
                     .cast("long").alias("outliers")))
    return (quart.join(whiskers, by)
                 .select(by, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                         "lower_whisker", "upper_whisker", "outliers"))


def approx_sentiment_box_stats(df: DataFrame, by="bank", score="sentiment_score",
                               accuracy: int = 10_000, grid: int = 1000) -> DataFrame:
    """Approximate quartiles per bank with bounded memory per group; n is exact.

    One quantile sketch per bank (``percentile_approx``, rank error about
    n / accuracy) is read at a fixed grid of ``grid`` probabilities. The
    sketch answers p with the value at rank ceil(p * n); the grid point that
    lands on the nearest rank to p * n is read, so small banks get exact
    nearest-rank quartiles and large ones stay within 1% of n in rank.
    """
    s = F.col(score)
    probs = [i / grid for i in range(1, grid + 1)]
    g = (df.filter(F.col(by).isNotNull() & s.isNotNull())
           .groupBy(by)
           .agg(F.count(s).alias("n"), F.percentile_approx(s, probs, accuracy).alias("_q")))
    n = F.col("n")

    def quartile(p: float) -> Column:
        nearest = F.greatest(F.lit(1), F.round(n * p))
        at = F.ceil(F.lit(float(grid)) * (nearest - 0.5) / n)
        return F.element_at(F.col("_q"), at.cast("int"))

    return g.select(by, "n", quartile(0.25).alias("q1"), quartile(0.5).alias("median"),
                    quartile(0.75).alias("q3"))


BIAS_THRESHOLDS = {"one_star_share": 0.4, "negative_share": 0.6, "mean_review_length": 50.0}


def bias_flags(df: DataFrame, by: str | None = None, thresholds=None,
               rating="rating", label="sentiment_label", text="review_text") -> DataFrame:
    """Three skew checks, overall or per ``by`` group: share of one-star
    ratings (> 0.4), share of NEGATIVE labels (> 0.6), and mean text length
    (< 50). A share with no qualifying row is 0; a null metric is not flagged."""
    th = {**BIAS_THRESHOLDS, **(thresholds or {})}
    r, lab = F.col(rating), F.col(label)

    def share(hit: Column, base: Column) -> Column:
        n = F.count(base)
        return F.when(n > 0, F.count_if(hit) / n).otherwise(F.lit(0.0))

    aggs = [share(r == 1, r).alias("one_star_share"),
            share(lab == NEGATIVE, lab).alias("negative_share"),
            F.avg(_nonempty_length(text)).alias("mean_review_length")]
    keys = [by] if by else []
    src = df.filter(F.col(by).isNotNull()) if by else df
    g = src.groupBy(*keys).agg(*aggs)
    def check(name: str, flagged: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), F.col(name).cast("double").alias("metric"),
                        F.lit(float(th[name])).alias("threshold"), flagged.alias("flagged"))

    checks = F.array(
        check("one_star_share", F.col("one_star_share") > th["one_star_share"]),
        check("negative_share", F.col("negative_share") > th["negative_share"]),
        check("mean_review_length", F.col("mean_review_length") < th["mean_review_length"]),
    )
    return (g.select(*keys, F.inline(checks))
             .withColumn("flagged", F.coalesce(F.col("flagged"), F.lit(False))))


def word_counts(df: DataFrame, text="review_text", by=()) -> DataFrame:
    """Occurrences of each keyword token (repeats within a review count)."""
    by = list(by)
    return (df.select(*by, F.explode(tx.keyword_tokens(text)).alias("word"))
              .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("mentions")))


def approx_top_words(df: DataFrame, k: int = 20, text="review_text",
                     max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate top-k keyword tokens from a mergeable frequent-items sketch.

    Each task summarises its words in a sketch of ``max_items_tracked``
    counters; only sketches are shuffled, never the vocabulary. The count
    error is at most about 3.5 / max_items_tracked of all tokens.
    """
    words = df.select(F.explode(tx.keyword_tokens(text)).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("word"), F.col("count").cast("long").alias("mentions_estimate"))


def bank_theme_sentiment(scored: DataFrame, themes: DataFrame) -> DataFrame:
    """Reviews, their share of the bank's, mean score and positive share per
    bank and theme.

    ``themes`` gives a ``theme`` to each ``review_id`` once; reviews without one
    form the null theme. Scores are joined after the text is gone, and counted
    per bank and theme before they are shuffled."""
    narrow = scored.select("bank", "review_id", "sentiment_score", "sentiment_label")
    groups = (narrow.join(themes.select("review_id", "theme"), "review_id", "left").groupBy("bank", "theme").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("mean_sentiment"),
        (100 * F.count_if(F.col("sentiment_label") == "POSITIVE") / F.count(F.lit(1))).alias("percent_positive")))
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("bank"))
    return groups.select("bank", "theme", "reviews", share.alias("share"), "mean_sentiment", "percent_positive")


def scorer_agreement(scored: DataFrame, scorers: dict[str, tuple[str, str]], by="bank", rating="rating") -> DataFrame:
    """How well sentiment scorers agree with star ratings, per bank and over
    all reviews (null bank).

    ``scorers`` maps each scorer's name to its label and score column. Reviews
    of four or five stars are good, of one or two bad; others are left out.
    ``accuracy`` is the share of reviews whose label fits, ``ranking`` the share
    of pairs of a good and a bad review in which the good one has the higher
    score (to nine decimals, equal scores count half). Pairs are counted from
    running totals of a distributed sort, so no task holds a whole bank.
    """
    spark = scored.sparkSession
    good = F.col(rating) >= 4
    verdicts = scored.filter(F.col(rating).isin(1, 2, 4, 5)).select(by, good.alias("_good"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("scorer"), F.col(label).eqNullSafe(POSITIVE).alias("positive"), F.round(score, 9).alias("score"))
        for name, (label, score) in scorers.items()])).alias("_v"))
    counts = verdicts.groupBy(by, "_v.scorer", "_v.score").agg(
        F.count_if("_good").alias("_goods"), F.count_if(~F.col("_good")).alias("_bads"),
        F.count_if(F.col("_good") == F.col("_v.positive")).alias("_right"))
    overall, own = F.struct(F.lit(None).cast("string").alias(by), "scorer"), F.struct(by, "scorer")
    grouped = (counts.withColumn("_group", F.explode(F.when(F.col(by).isNull(), F.array(overall)).otherwise(F.array(overall, own))))
               .groupBy("_group", "score").agg(*[F.sum(c).alias(c) for c in ("_goods", "_bads", "_right")]))

    # Written once, so that totals and rows see the same partitions.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(grouped.repartitionByRange(parts, "_group", "score").withColumn("_part", F.spark_partition_id()), "score-ranges")
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_group", "_part").agg(F.sum("_bads").alias("_bads"))
               .select("_group", "_part", F.coalesce(F.sum("_bads").over(earlier), F.lit(0)).alias("_offset")))
    lower = Window.partitionBy("_group", "_part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_offset") + F.coalesce(F.sum("_bads").over(lower), F.lit(0))
    won = F.col("_goods") * (below + F.col("_bads") / 2)
    reviews, pairs = F.sum(F.col("_goods") + F.col("_bads")), F.sum("_goods").cast("double") * F.sum("_bads")
    return (ranged.join(offsets, ["_group", "_part"]).withColumn("_won", won).groupBy("_group")
            .agg(reviews.alias("reviews"), (F.sum("_right") / reviews).alias("accuracy"),
                 (F.sum("_won") / F.nullif(pairs, F.lit(0.0))).alias("ranking"))
            .select("_group.*", "reviews", "accuracy", "ranking"))
