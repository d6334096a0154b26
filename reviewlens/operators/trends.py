"""How reviews change: edits of a review, ratings per release and after a
reply, new complaints, sentiment per month, and bootstrap bands of mean sentiment."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx

# A release as three whole numbers in ASCII digits.
RELEASE_PATTERN = r"\A[0-9]+\.[0-9]+\.[0-9]+\z"


def review_history(records: DataFrame, keys=("app_id", "reviewId"), watched=("content", "score"),
                   order="ingest_seq") -> DataFrame:
    """Every version of each review, with the span of ``order`` in which it held.

    A version starts at a review's first record and wherever a ``watched``
    column differs from the record just before (nulls are equal). Repeated
    records change nothing, so they start none. Adds ``version`` from 1,
    ``from_seq``, and ``to_seq``, the start of the next version or null.
    Records with a null in ``keys`` are left out.
    """
    by_order = Window.partitionBy(*keys).orderBy(order)
    before = F.lag(F.struct(*watched)).over(by_order)
    known = F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda known: known)
    starts = (records.filter(known).withColumn("_before", before)
              .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*watched))))
    return (starts.withColumn("version", F.row_number().over(by_order))
            .withColumn("from_seq", F.col(order))
            .withColumn("to_seq", F.lead(order).over(by_order))
            .drop("_before"))


def _number_order(version: Column) -> list[Column]:
    """Sort keys that order dotted numbers by value, however long they are:
    without leading zeros, a longer number is the larger one."""
    parts = [F.ltrim(F.split_part(version, F.lit("."), F.lit(i)), F.lit("0")) for i in (1, 2, 3)]
    return [key for part in parts for key in (F.length(part), part)] + [version]


def release_ratings(reviews: DataFrame, release="reviewCreatedVersion", rating="score") -> DataFrame:
    """Ratings per app and release, beside the release before it.

    Only rated reviews of a release named by three dotted numbers count.
    Releases are ordered number by number, equal ones by their text."""
    rated = reviews.filter(F.col(rating).isNotNull() & F.col(release).rlike(RELEASE_PATTERN))
    per_release = rated.groupBy("app_id", F.col(release).alias("release")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(rating).alias("mean_score"),
        F.avg((F.col(rating) == 1).cast("double")).alias("one_star_share"))
    in_order = Window.partitionBy("app_id").orderBy(*_number_order(F.col("release")))
    return per_release.select("*", F.lag("release").over(in_order).alias("previous_release"),
                              F.lag("mean_score").over(in_order).alias("previous_mean_score"))


def rising_complaints(reviews: DataFrame, days: int = 90, n: int = 10, text="content", rating="score", at="at") -> DataFrame:
    """The ``n`` words per app whose share among its bad reviews rose most.

    ``reviews`` are cleaned: one row per review, whole-number ratings and
    calendar days. Reviews of one or two stars from the last ``days`` days of
    the whole table are compared with all earlier ones; a review counts once
    for each of its words. Apps without complaints in both spans are left out.
    """
    latest = reviews.agg(F.max(at)).scalar()
    complaints = (reviews.filter(F.col(rating).isin(1, 2))
                  .withColumn("_recent", F.col(at) > F.date_sub(latest, days)))
    counts = [F.count_if("_recent"), F.count_if(~F.col("_recent"))]
    totals = complaints.groupBy("app_id").agg(counts[0].alias("_recent_all"), counts[1].alias("_earlier_all"))
    words = (complaints.select("app_id", "_recent", F.explode(F.array_distinct(tx.keyword_tokens(text))).alias("word"))
             .groupBy("app_id", "word").agg(counts[0].alias("recent_reviews"), counts[1].alias("_earlier")))
    shares = (words.join(totals.filter("_recent_all > 0 AND _earlier_all > 0"), "app_id")
              .withColumn("recent_share", F.col("recent_reviews") / F.col("_recent_all"))
              .withColumn("earlier_share", F.col("_earlier") / F.col("_earlier_all"))
              .withColumn("rise", F.round(F.col("recent_share") - F.col("earlier_share"), 9)))
    most = Window.partitionBy("app_id").orderBy(F.col("rise").desc(), "word")
    return (shares.filter("rise > 0").withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= n)
            .select("app_id", "rank", "word", "recent_reviews", "recent_share", "earlier_share", "rise"))


def reply_effect(records: DataFrame, keys=("app_id", "reviewId"), order="ingest_seq", rating="score") -> DataFrame:
    """How ratings changed after a developer's reply, per app, beside the
    changes of edited reviews that got none.

    ``records`` are all fetched records, whose first column of ``keys`` names
    the app. An answered review is compared by its last records up to and
    after its first reply, an unanswered one by its first and last record.
    Reviews without both ratings count in ``reviews`` alone; records with a
    null in ``keys`` are left out.
    """
    keys = list(keys)
    known = records.dropna(subset=keys).select(*keys, order, "at", "repliedAt", rating)
    replies = known.filter(F.col("repliedAt").isNotNull()).groupBy(*keys).agg(F.min("repliedAt").alias("_replied"))
    by_review = known.join(replies, keys, "left").groupBy(*keys).agg(
        F.max("_replied").isNotNull().alias("answered"), (F.min(order) < F.max(order)).alias("_edited"),
        F.min_by(rating, order).alias("_first"), F.max_by(rating, order).alias("_last"),
        F.max_by(rating, F.when(F.col("at") <= F.col("_replied"), F.col(order))).alias("_before"),
        F.max_by(rating, F.when(F.col("at") > F.col("_replied"), F.col(order))).alias("_after"))
    change = (F.when(F.col("answered"), F.col("_after") - F.col("_before"))
              .when(F.col("_edited"), F.col("_last") - F.col("_first")))
    return by_review.withColumn("_change", change).groupBy(keys[0], "answered").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("_change").alias("compared"), F.avg("_change").alias("mean_change"),
        F.avg((F.col("_change") > 0).cast("double")).alias("raised_share"))


def monthly_sentiment(scored: DataFrame, score="sentiment_score", label="sentiment_label") -> DataFrame:
    """Reviews, mean score and positive share per bank and calendar month.

    Each bank has every month from its first to its last; a month without
    reviews has 0 ``reviews`` and nulls. ``previous_mean`` is the mean of the
    calendar month before."""
    months = (scored.filter(F.col("bank").isNotNull() & F.col("review_date").isNotNull())
              .groupBy("bank", F.trunc("review_date", "month").alias("month")).agg(
                  F.count(F.lit(1)).alias("reviews"), F.avg(score).alias("mean_sentiment"),
                  (100 * F.count_if(F.col(label) == "POSITIVE") / F.count(F.lit(1))).alias("percent_positive")))
    by_month = Window.partitionBy("bank").orderBy("month")
    # Each month brings along the empty ones up to the next.
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    filled = months.withColumn("_until", until).withColumn(
        "_month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    own = F.col("_month") == F.col("month")
    filled = filled.select(
        "bank", F.col("_month").alias("month"), F.when(own, F.col("reviews")).otherwise(F.lit(0)).alias("reviews"),
        F.when(own, F.col("mean_sentiment")).alias("mean_sentiment"), F.when(own, F.col("percent_positive")).alias("percent_positive"))
    return filled.withColumn("previous_mean", F.lag("mean_sentiment").over(by_month))


def sentiment_bootstrap_band(scored: DataFrame, by=("bank", "rating"), score="sentiment_score",
                             resamples: int = 2000, seed: int = 0) -> DataFrame:
    """Mean score per group with a 95% bootstrap interval.

    In a resample each score counts as often as a Poisson draw says, which for
    one value with m occurrences is a draw of mean m. Draws depend on ``seed``,
    the group and the value alone, so that the band is the same however rows
    are ordered or split. Tasks send one sum per group and resample. Groups
    with a null in the first of ``by`` and null scores are left out; a group of
    one score has no interval.
    """
    by = list(by)
    values = (scored.filter(F.col(by[0]).isNotNull() & F.col(score).isNotNull())
              .groupBy(*by, F.col(score).alias("_value")).agg(F.count(F.lit(1)).alias("_times")))
    drawn = values.select(F.struct(*by).alias("_group"), "_value", "_times",
                          F.xxhash64(F.lit(seed), *by, "_value").alias("_seed"), F.to_json(F.struct(*by)).alias("_name"))
    group_type = drawn.schema["_group"].dataType.simpleString()

    def resample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            first: dict[str, int] = {}
            rows = zip(*(column.to_pylist() for column in batch.columns[1:]))
            for row, (value, times, key, name) in enumerate(rows):
                draws = np.random.Generator(np.random.Philox(key=key & (1 << 64) - 1)).poisson(times, resamples)
                if name not in sums:
                    sums[name], first[name] = np.zeros((2, resamples)), row
                sums[name] += (draws * value, draws)
            if sums:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first.values())), pa.array([s[0] for s in sums.values()]),
                     pa.array([s[1] for s in sums.values()])], names=["_group", "_totals", "_counts"])

    totals = (drawn.mapInArrow(resample, f"_group {group_type}, _totals array<double>, _counts array<double>")
              .select("_group", F.posexplode(F.arrays_zip("_totals", "_counts")).alias("_resample", "_sums"))
              .groupBy("_group", "_resample").agg((F.sum("_sums._totals") / F.nullif(F.sum("_sums._counts"), F.lit(0.0))).alias("_mean")))
    bands = totals.groupBy("_group").agg(F.percentile("_mean", F.array(F.lit(0.025), F.lit(0.975))).alias("_band"))
    means = values.groupBy(F.struct(*by).alias("_group")).agg(
        F.sum("_times").alias("n"), (F.sum(F.col("_value") * F.col("_times")) / F.sum("_times")).alias("mean_sentiment"))
    joined = means.alias("m").join(bands.alias("b"), F.expr("m._group <=> b._group"))
    several = F.col("n") > 1
    return joined.select("m._group.*", "n", "mean_sentiment",
                         F.when(several, F.least(F.col("_band")[0], "mean_sentiment")).alias("ci_low"),
                         F.when(several, F.greatest(F.col("_band")[1], "mean_sentiment")).alias("ci_high"))
