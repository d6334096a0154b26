"""Named jobs for trends: review edits, replies, releases, new complaints,
months, themes per bank and bootstrap bands of the sentiment trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cleaning as cl
from reviewlens.operators import sentiment as se
from reviewlens.operators import summary as sm
from reviewlens.operators import trends as tr
from reviewlens.queries.cleaning import CLEAN_REVIEWS_SQL, DEDUPE_REVIEWS_SQL
from reviewlens.queries.common import raw_reviews, table
from reviewlens.queries.sql_parts import keyword_tokens_sql, polarity_cte
from reviewlens.session import spread


def review_history(spark: SparkSession, base: str) -> DataFrame:
    """Every edit of every fetched review, with the span in which it held."""
    return tr.review_history(raw_reviews(spark, base)).select(
        "app_id", "reviewId", "version", "content", "score", "at", "from_seq", "to_seq")


def release_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per app release beside those of the release before."""
    reviews = raw_reviews(spark, base).select("app_id", "reviewId", "ingest_seq", "score", "reviewCreatedVersion")
    return tr.release_ratings(cl.dedupe_reviews(reviews))


def rising_complaints(spark: SparkSession, base: str) -> DataFrame:
    """What each app's users newly complain about."""
    reviews = raw_reviews(spark, base).select("app_id", "reviewId", "ingest_seq", "content", "score", "at")
    return tr.rising_complaints(cl.clean_reviews(reviews))


def reply_effect(spark: SparkSession, base: str) -> DataFrame:
    """Whether developer replies win users back."""
    return tr.reply_effect(raw_reviews(spark, base))


def monthly_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment per bank and calendar month, without gaps."""
    return tr.monthly_sentiment(table(spark, base, "scored_reviews"))


def sentiment_bootstrap_band(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment trend with bootstrap intervals."""
    return tr.sentiment_bootstrap_band(table(spark, base, "scored_reviews"))


def bank_theme_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """What each bank's users write about, and how they feel about it."""
    exports = cl.bank_from_filename(spread(table(spark, base, "review_exports")))
    scored = se.score_reviews(exports, table(spark, base, "lexicon"))
    return sm.bank_theme_sentiment(scored, table(spark, base, "review_themes"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

REVIEW_HISTORY_SQL = """
WITH recs AS (
    SELECT app_id, "reviewId", ingest_seq, any_value(content) AS content, any_value(score) AS score, any_value("at") AS "at"
    FROM store_reviews WHERE "reviewId" IS NOT NULL GROUP BY app_id, "reviewId", ingest_seq),
marked AS (
    SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w OR score IS DISTINCT FROM lag(score) OVER w AS starts
    FROM recs WINDOW w AS (PARTITION BY app_id, "reviewId" ORDER BY ingest_seq))
SELECT app_id, "reviewId", CAST(row_number() OVER w AS INTEGER) AS version, content, score, "at",
       ingest_seq AS from_seq, lead(ingest_seq) OVER w AS to_seq
FROM marked WHERE starts WINDOW w AS (PARTITION BY app_id, "reviewId" ORDER BY ingest_seq)"""

RELEASE_RATINGS_SQL = f"""
WITH rel AS (
    SELECT app_id, "reviewCreatedVersion" AS release, count(*) AS reviews, avg(score) AS mean_score,
           avg(CASE WHEN score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_share
    FROM ({DEDUPE_REVIEWS_SQL})
    WHERE score IS NOT NULL AND regexp_full_match("reviewCreatedVersion", '[0-9]+\\.[0-9]+\\.[0-9]+')
    GROUP BY ALL)
SELECT *, lag(release) OVER w AS previous_release, lag(mean_score) OVER w AS previous_mean_score
FROM rel WINDOW w AS (PARTITION BY app_id ORDER BY CAST(split_part(release, '.', 1) AS HUGEINT),
    CAST(split_part(release, '.', 2) AS HUGEINT), CAST(split_part(release, '.', 3) AS HUGEINT), release)"""

MONTHLY_SENTIMENT_SQL = """
WITH kept AS (
    SELECT bank, CAST(date_trunc('month', review_date) AS DATE) AS month, sentiment_score, sentiment_label
    FROM scored_reviews WHERE bank IS NOT NULL AND review_date IS NOT NULL),
months AS (
    SELECT bank, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM kept GROUP BY bank),
filled AS (
    SELECT m.bank, m.month, count(k.bank) AS reviews, avg(k.sentiment_score) AS mean_sentiment,
           100.0 * count(*) FILTER (WHERE k.sentiment_label = 'POSITIVE') / nullif(count(k.bank), 0) AS percent_positive
    FROM months m LEFT JOIN kept k ON k.bank = m.bank AND k.month = m.month GROUP BY m.bank, m.month)
SELECT *, lag(mean_sentiment) OVER (PARTITION BY bank ORDER BY month) AS previous_mean FROM filled"""

BANK_THEME_SENTIMENT_SQL = f"""
WITH exports AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, review_id, review_text,
           coalesce(bank, CASE WHEN strpos(file_name, '_reviews_') > 0 THEN split_part(file_name, '_reviews_', 1)
                               WHEN suffix(file_name, '_reviews.csv') THEN left(file_name, length(file_name) - 12)
                               ELSE file_name END) AS bank
    FROM review_exports),
{polarity_cte("exports", "rid", "review_text")},
scored AS (
    SELECT e.bank, t.theme, CASE WHEN p.polarity >= 0 THEN 1 ELSE -1 END * (0.5 + abs(p.polarity) / 2) AS score
    FROM exports e JOIN polarity p ON p.k = e.rid LEFT JOIN review_themes t ON t.review_id = e.review_id)
SELECT bank, theme, count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY bank) AS share,
       avg(score) AS mean_sentiment, 100.0 * count(*) FILTER (WHERE score > 0) / count(*) AS percent_positive
FROM scored GROUP BY bank, theme"""

RISING_COMPLAINTS_SQL = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_REVIEWS_SQL}),
bad AS (SELECT app_id, "reviewId" AS id, content, "at" > (SELECT max("at") FROM cleaned) - 90 AS recent FROM cleaned WHERE score IN (1, 2)),
totals AS (SELECT app_id, count(*) FILTER (WHERE recent) AS r, count(*) FILTER (WHERE NOT recent) AS e FROM bad GROUP BY app_id),
words AS (
    SELECT app_id, word, count(*) FILTER (WHERE recent) AS r, count(*) FILTER (WHERE NOT recent) AS e
    FROM (SELECT app_id, recent, unnest(list_distinct({keyword_tokens_sql("content")})) AS word FROM bad) GROUP BY app_id, word),
shares AS (
    SELECT w.app_id, word, w.r AS recent_reviews, w.r / t.r AS recent_share, w.e / t.e AS earlier_share,
           round(w.r / t.r - w.e / t.e, 9) AS rise
    FROM words w JOIN totals t ON t.app_id = w.app_id WHERE t.r > 0 AND t.e > 0)
SELECT app_id, CAST(row_number() OVER w AS INTEGER) AS rank, word, recent_reviews, recent_share, earlier_share, rise
FROM shares WHERE rise > 0 WINDOW w AS (PARTITION BY app_id ORDER BY rise DESC, word) QUALIFY rank <= 10"""

REPLY_EFFECT_SQL = """
WITH recs AS (
    SELECT DISTINCT app_id, "reviewId" AS id, ingest_seq, "at", "repliedAt" AS replied, score FROM store_reviews WHERE "reviewId" IS NOT NULL),
marked AS (SELECT *, min(replied) OVER (PARTITION BY app_id, id) AS reply FROM recs),
sides AS (
    SELECT app_id, id, reply IS NOT NULL AS answered,
           list(score ORDER BY ingest_seq DESC) FILTER (WHERE reply IS NULL OR "at" <= reply) AS up_to,
           list(score ORDER BY ingest_seq DESC) FILTER (WHERE "at" > reply) AS later
    FROM marked GROUP BY app_id, id, reply),
changes AS (
    SELECT app_id, answered, CASE WHEN answered THEN later[1] - up_to[1] WHEN len(up_to) > 1 THEN up_to[1] - up_to[-1] END AS change
    FROM sides)
SELECT app_id, answered, count(*) AS reviews, count(change) AS compared, avg(change) AS mean_change,
       avg(CASE WHEN change > 0 THEN 1.0 WHEN change IS NOT NULL THEN 0.0 END) AS raised_share
FROM changes GROUP BY app_id, answered"""
