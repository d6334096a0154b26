"""Named jobs for sentiment: lexicon polarity, the default classifier,
model inference and sentiment summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as cl
from reviewlens.operators import sentiment as se
from reviewlens.operators import summary as sm
from reviewlens.operators.models import classify_with_trained, network_loader, train_classifier
from reviewlens.queries.cleaning import PREPARE_EXPORT_SQL
from reviewlens.queries.common import per_record, raw_reviews, table
from reviewlens.queries.sql_parts import polarity_cte
from reviewlens.session import materialize, new_work_dir, spread

SUMMARY_COLUMNS = ["bank", "rating", "review_count", "mean_sentiment", "std_sentiment",
                   "min_sentiment", "max_sentiment", "percent_positive"]


# Reviews from this day on test a classifier; older ones train it.
HELD_OUT_FROM = dt.date(2025, 7, 1)


def _raw_text(spark: SparkSession, base: str) -> DataFrame:
    return spread(raw_reviews(spark, base).select("ingest_seq", "content"))


def sentiment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment figures per bank and star rating over scored reviews."""
    return sm.sentiment_summary(table(spark, base, "scored_reviews")).select(*SUMMARY_COLUMNS)


def sentiment_summary_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment figures per scored file, bank and rating."""
    out = sm.sentiment_summary(table(spark, base, "scored_reviews"), by=("file_name", "bank", "rating"))
    return out.select("file_name", *SUMMARY_COLUMNS)


def bank_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Mean signed score per bank."""
    return sm.bank_sentiment(table(spark, base, "scored_reviews")).select(
        "bank", "review_count", "mean_sentiment")


def best_bank(spark: SparkSession, base: str) -> DataFrame:
    """The bank with the highest mean score."""
    return sm.best_bank(table(spark, base, "scored_reviews"))


def lexicon_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon polarity of every record's text."""
    scored = se.lexicon_polarity(_raw_text(spark, base), table(spark, base, "lexicon"))
    return per_record(scored.select("ingest_seq", "polarity"))


def classify_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Default classifier label and confidence of every record."""
    scored = se.classify_sentiment(_raw_text(spark, base), table(spark, base, "lexicon"))
    return per_record(scored.select("ingest_seq", "sentiment_label", "confidence"))


def signed_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Signed sentiment score of every record."""
    scored = se.classify_sentiment(_raw_text(spark, base), table(spark, base, "lexicon"))
    return per_record(se.signed_sentiment(scored).select("ingest_seq", "sentiment_score", "sentiment_label"))


def polarity_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Positive, negative or neutral cohort of every record by polarity."""
    p = se.lexicon_polarity(_raw_text(spark, base), table(spark, base, "lexicon"))
    return per_record(se.polarity_cohorts(p).select("ingest_seq", "polarity", "cohort"))


def raw_to_sentiment_summary(spark: SparkSession, base: str) -> DataFrame:
    """From raw records: clean, export, score with the lexicon, summarise."""
    export = cl.prepare_export(cl.clean_reviews(raw_reviews(spark, base)))
    scored = se.score_reviews(export, table(spark, base, "lexicon"))
    return sm.sentiment_summary(scored).select(*SUMMARY_COLUMNS)


def model_sentiment_inference(spark: SparkSession, base: str) -> DataFrame:
    """Every exported review scored by the stored network, in batches on the executors."""
    exports = spread(table(spark, base, "review_exports"))
    loader = network_loader(table(spark, base, "sentiment_model"))
    return se.signed_sentiment(se.classify_with_model(exports, loader, text="review_text", batch_size=1024))


def train_sentiment_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Learn sentiment from the star ratings of older reviews, save the model,
    load it again and test it on the reviews from ``HELD_OUT_FROM`` on."""
    raw = raw_reviews(spark, base).select("app_id", "reviewId", "ingest_seq", "content", "score", "at")
    score = F.col("score")
    labelled = materialize(
        cl.clean_reviews(raw).withColumn("label", F.when(score.isin(4, 5), se.POSITIVE).when(score.isin(1, 2), se.NEGATIVE))
        .filter("label is not null"), "labelled")
    held_out = F.col("at") >= F.lit(HELD_OUT_FROM)
    path = new_work_dir(spark, "classifier")
    train_classifier(labelled.filter(~held_out), path)
    return classify_with_trained(labelled.filter(held_out), path).select(
        "app_id", "reviewId", "label", "prediction", "confidence")


def compare_sentiment_scorers(spark: SparkSession, base: str) -> DataFrame:
    """How far the stored classifier results and the lexicon scorer agree with
    the stars, per bank."""
    stored = table(spark, base, "scored_reviews").filter("sentiment_score IS NOT NULL AND sentiment_label IS NOT NULL").select(
        "bank", "rating", "review_text", F.col("sentiment_label").alias("stored_label"), F.col("sentiment_score").alias("stored_score"))
    both = se.score_reviews(spread(stored), table(spark, base, "lexicon"))
    return sm.scorer_agreement(both, {"classifier": ("stored_label", "stored_score"), "lexicon": ("sentiment_label", "sentiment_score")})


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

SUMMARY_AGGS_SQL = """
       count(sentiment_score) AS review_count, avg(sentiment_score) AS mean_sentiment,
       stddev_samp(sentiment_score) AS std_sentiment, min(sentiment_score) AS min_sentiment,
       max(sentiment_score) AS max_sentiment,
       100.0 * count(*) FILTER (WHERE sentiment_label = 'POSITIVE') / count(*) AS percent_positive"""

SENTIMENT_SUMMARY_SQL = f"""
SELECT bank, rating, {SUMMARY_AGGS_SQL}
FROM scored_reviews WHERE bank IS NOT NULL GROUP BY bank, rating"""

SENTIMENT_SUMMARY_PER_FILE_SQL = f"""
SELECT file_name, bank, rating, {SUMMARY_AGGS_SQL}
FROM scored_reviews WHERE bank IS NOT NULL GROUP BY file_name, bank, rating"""

BANK_SENTIMENT_SQL = """
SELECT bank, count(sentiment_score) AS review_count, avg(sentiment_score) AS mean_sentiment
FROM scored_reviews WHERE bank IS NOT NULL GROUP BY bank"""

BEST_BANK_SQL = """
SELECT bank, avg(sentiment_score) AS mean_sentiment
FROM scored_reviews WHERE bank IS NOT NULL GROUP BY bank
HAVING avg(sentiment_score) IS NOT NULL
ORDER BY round(mean_sentiment, 12) DESC, bank LIMIT 1"""

_RECORDS = "(SELECT DISTINCT ingest_seq, content FROM store_reviews)"

LEXICON_POLARITY_SQL = f"""
WITH recs AS {_RECORDS}, {polarity_cte("recs", "ingest_seq", "content")}
SELECT k AS ingest_seq, polarity FROM polarity"""

CLASSIFY_SENTIMENT_SQL = f"""
WITH recs AS {_RECORDS}, {polarity_cte("recs", "ingest_seq", "content")}
SELECT k AS ingest_seq, CASE WHEN polarity >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
       0.5 + abs(polarity) / 2 AS confidence
FROM polarity"""

SIGNED_SENTIMENT_SQL = f"""
WITH recs AS {_RECORDS}, {polarity_cte("recs", "ingest_seq", "content")}
SELECT k AS ingest_seq,
       CASE WHEN polarity >= 0 THEN 1 ELSE -1 END * (0.5 + abs(polarity) / 2) AS sentiment_score,
       CASE WHEN polarity >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label
FROM polarity"""

POLARITY_COHORTS_SQL = f"""
WITH recs AS {_RECORDS}, {polarity_cte("recs", "ingest_seq", "content")}
SELECT k AS ingest_seq, polarity,
       CASE WHEN polarity > 0.2 THEN 'positive' WHEN polarity < -0.2 THEN 'negative' ELSE 'neutral' END AS cohort
FROM polarity"""

RAW_TO_SENTIMENT_SUMMARY_SQL = f"""
WITH export AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({PREPARE_EXPORT_SQL})),
{polarity_cte("export", "rid", "review_text")},
scored AS (
    SELECT e.bank, e.rating,
           CASE WHEN p.polarity >= 0 THEN 1 ELSE -1 END * (0.5 + abs(p.polarity) / 2) AS sentiment_score,
           CASE WHEN p.polarity >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label
    FROM export e JOIN polarity p ON p.k = e.rid
)
SELECT bank, rating, {SUMMARY_AGGS_SQL}
FROM scored WHERE bank IS NOT NULL GROUP BY bank, rating"""

COMPARE_SENTIMENT_SCORERS_SQL = f"""
WITH rated AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, bank, rating >= 4 AS good, review_text, sentiment_label, sentiment_score
    FROM scored_reviews WHERE rating IN (1, 2, 4, 5) AND sentiment_score IS NOT NULL AND sentiment_label IS NOT NULL),
{polarity_cte("rated", "rid", "review_text")},
verdicts AS (
    SELECT bank, good, 'classifier' AS scorer, sentiment_label = 'POSITIVE' AS positive, round(sentiment_score, 9) AS score FROM rated
    UNION ALL
    SELECT bank, good, 'lexicon', polarity >= 0, round(CASE WHEN polarity >= 0 THEN 1 ELSE -1 END * (0.5 + abs(polarity) / 2), 9)
    FROM rated JOIN polarity ON k = rid),
grouped AS (SELECT true AS overall, * REPLACE (NULL AS bank) FROM verdicts UNION ALL SELECT false, * FROM verdicts WHERE bank IS NOT NULL),
counts AS (
    SELECT overall, bank, scorer, score, count(*) AS n, count(*) FILTER (WHERE good) AS goods, count(*) FILTER (WHERE NOT good) AS bads,
           count(*) FILTER (WHERE good = positive) AS fits
    FROM grouped GROUP BY ALL),
pairs AS (
    SELECT *, goods * (coalesce(sum(bads) OVER (PARTITION BY overall, bank, scorer ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + bads / 2) AS won FROM counts)
SELECT bank, scorer, CAST(sum(n) AS BIGINT) AS reviews, sum(fits) / sum(n) AS accuracy,
       sum(won) / nullif(CAST(sum(goods) AS DOUBLE) * sum(bads), 0) AS ranking
FROM pairs GROUP BY overall, bank, scorer"""
