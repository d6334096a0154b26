"""Drivers and pain points, word-cloud weights and rule-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators.sentiment import Lexicon

DRIVER = "driver"
PAIN_POINT = "pain_point"


def review_cohorts(df: DataFrame, lexicon: DataFrame, text="review_text",
                   threshold: float = 0.2) -> DataFrame:
    """Tag each review 'driver' (polarity > threshold), 'pain_point'
    (polarity < -threshold) or null (neither)."""
    p = F.col("_polarity")
    scored = Lexicon(lexicon).with_polarity(df, F.coalesce(F.col(text), F.lit("")), "_polarity")
    return scored.withColumn(
        "cohort",
        F.when(p > threshold, F.lit(DRIVER)).when(p < -threshold, F.lit(PAIN_POINT))).drop("_polarity")


def top_words(counts: DataFrame, n: int, by=("cohort",)) -> DataFrame:
    """Rank words per group by mentions (ties by word) and keep the top ``n``.
    Spark keeps ``n`` rows per group in each task before the shuffle."""
    w = Window.partitionBy(*by).orderBy(F.col("mentions").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= n)
                  .select(*by, "rank", "word", "mentions"))


def drivers_and_pain_points(df: DataFrame, lexicon: DataFrame, n: int = 10,
                            by=(), text="review_text") -> DataFrame:
    """The ``n`` most mentioned keyword tokens of clearly positive reviews
    (drivers) and clearly negative reviews (pain points), per ``by`` group."""
    by = list(by)
    src = df
    for c in by:
        src = src.filter(F.col(c).isNotNull())
    tagged = review_cohorts(src.select(*by, text), lexicon, text)
    # Reviews outside both cohorts explode to no rows.
    words = F.when(F.col("cohort").isNotNull(), tx.keyword_tokens(text))
    counts = (tagged.select(*by, "cohort", F.explode(words).alias("word"))
                    .groupBy(*by, "cohort", "word").agg(F.count(F.lit(1)).alias("mentions")))
    return top_words(counts, n, by=[*by, "cohort"])


def word_weights(top: DataFrame, by=("cohort",)) -> DataFrame:
    """Each top word's mentions over the largest mentions of its group, in (0, 1]."""
    w = Window.partitionBy(*by)
    return top.select(*by, "word", (F.col("mentions") / F.max("mentions").over(w)).alias("weight"))


def best_bank_message(bank) -> F.Column:
    return F.concat(F.lit("Adopt the practices of "), bank,
                    F.lit(", which has the highest mean sentiment."))


def recommendations(top: DataFrame, rules: DataFrame, best: DataFrame) -> DataFrame:
    """Advice lines: each rule whose trigger word is among its cohort's top
    words, once, in rule order; then one line naming the best bank."""
    fired = (rules.join(top.select("cohort", "word").distinct(),
                        ["cohort", "word"], "left_semi")
                  .groupBy("rule_id").agg(F.min("message").alias("message"))
                  .select(F.lit(0).alias("_part"), F.col("rule_id").cast("long").alias("rule_id"),
                          F.lit(None).cast("string").alias("bank"), "message"))
    last = best.select(F.lit(1).alias("_part"), F.lit(None).cast("long").alias("rule_id"),
                       F.col("bank"), best_bank_message(F.col("bank")).alias("message"))
    lines = fired.unionByName(last)
    order = Window.orderBy("_part", "rule_id")
    return lines.select(F.row_number().over(order).alias("line"), "rule_id", "bank", "message")
