"""Named jobs over raw store records and exports: reading, cleaning,
deduplication, export shaping and record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import cleaning as cl
from reviewlens.operators import summary as sm
from reviewlens.queries.common import per_record, raw_reviews, records, table
from reviewlens.queries.sql_parts import WS_CHARS

RAW_COLUMNS = ["reviewId", "userName", "content", "score", "thumbsUpCount", "reviewCreatedVersion",
               "at", "replyContent", "repliedAt", "appVersion", "app_name", "app_id", "ingest_seq"]


def read_raw_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Every landed raw record, copies included, with the declared schema."""
    return raw_reviews(spark, base)


def dedupe_reviews(spark: SparkSession, base: str) -> DataFrame:
    """First fetched record per (app, review id)."""
    return cl.dedupe_reviews(raw_reviews(spark, base)).select(*RAW_COLUMNS)


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    """Per record: null text to '' and null rating to 0, ratings as integers."""
    return cl.fill_missing(records(spark, base, "content", "score"))


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per record: the calendar day of the review time."""
    days = cl.normalize_dates(raw_reviews(spark, base).select("ingest_seq", "at"), "at", "review_day")
    return per_record(days.select("ingest_seq", "review_day"))


def strip_text(spark: SparkSession, base: str) -> DataFrame:
    """Per record: text without leading and trailing white space."""
    return cl.strip_text(records(spark, base, "content"))


def clean_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, filled, day-cut and trimmed raw records, all apps."""
    return cl.clean_reviews(raw_reviews(spark, base)).select(*RAW_COLUMNS)


def prepare_export(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned records in the six-column export form."""
    return cl.prepare_export(cl.clean_reviews(raw_reviews(spark, base)))


def coerce_rating(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct text rating of the exports and the integer it becomes."""
    ratings = table(spark, base, "review_exports").select(F.col("rating").alias("rating_text")).distinct()
    return ratings.withColumn("rating", tx.coerce_rating("rating_text"))


def latest_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The 400 newest records per app, before deduplication."""
    return cl.latest_reviews(raw_reviews(spark, base), 400).select(
        "app_id", "rank", "reviewId", "at", "ingest_seq")


def tag_apps(spark: SparkSession, base: str) -> DataFrame:
    """Records of catalogued apps with the catalog's app name."""
    recs = records(spark, base, "app_id")
    return cl.tag_apps(recs, table(spark, base, "app_catalog")).select("ingest_seq", "app_id", "app_name")


def review_counts(spark: SparkSession, base: str) -> DataFrame:
    """Fetched records per app and in total."""
    return sm.review_counts(raw_reviews(spark, base).select("app_name"))


def dedupe_report(spark: SparkSession, base: str) -> DataFrame:
    """Per app: raw, kept, removed and copied records."""
    return sm.dedupe_report(raw_reviews(spark, base).select("app_id", "reviewId", "ingest_seq"))


def approx_distinct_reviews_per_app(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct review ids per app (about 1% error)."""
    return (raw_reviews(spark, base).groupBy("app_id")
            .agg(F.approx_count_distinct("reviewId", 0.01).cast("double").alias("distinct_reviews")))


def bank_from_filename(spark: SparkSession, base: str) -> DataFrame:
    """Exports with a null bank filled from the file name."""
    return cl.bank_from_filename(table(spark, base, "review_exports"))


def combine_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Exports and scored reviews stacked by column name."""
    out = cl.combine_reviews(table(spark, base, "review_exports"), table(spark, base, "scored_reviews"))
    return out.select("bank", "rating", "review_date", "review_text", "review_id", "source",
                      "file_name", "sentiment_score", "sentiment_label")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

READ_RAW_REVIEWS_SQL = "SELECT * FROM store_reviews"

_FIRST_RECORDS = """
SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, reviewId ORDER BY ingest_seq) AS _rn
    FROM store_reviews)
WHERE _rn = 1"""

DEDUPE_REVIEWS_SQL = _FIRST_RECORDS

FILL_MISSING_SQL = """
SELECT DISTINCT ingest_seq, coalesce(content, '') AS content,
       CAST(trunc(coalesce(score, 0)) AS INTEGER) AS score
FROM store_reviews"""

NORMALIZE_DATES_SQL = 'SELECT DISTINCT ingest_seq, CAST("at" AS DATE) AS review_day FROM store_reviews'

STRIP_TEXT_SQL = f"SELECT DISTINCT ingest_seq, trim(content, {WS_CHARS}) AS content FROM store_reviews"

CLEAN_REVIEWS_SQL = f"""
SELECT reviewId, userName, trim(coalesce(content, ''), {WS_CHARS}) AS content,
       CAST(trunc(coalesce(score, 0)) AS INTEGER) AS score, thumbsUpCount, reviewCreatedVersion,
       CAST("at" AS DATE) AS "at", replyContent, repliedAt, appVersion, app_name, app_id, ingest_seq
FROM ({_FIRST_RECORDS})"""

PREPARE_EXPORT_SQL = f"""
SELECT app_name AS bank, score AS rating, "at" AS review_date, content AS review_text,
       reviewId AS review_id, 'Google Play Store' AS source
FROM ({CLEAN_REVIEWS_SQL})"""

COERCE_RATING_SQL = """
SELECT DISTINCT rating AS rating_text,
       coalesce(TRY_CAST(trunc(TRY_CAST(trim(rating) AS DOUBLE)) AS INTEGER), 0) AS rating
FROM review_exports"""

LATEST_REVIEWS_SQL = """
SELECT app_id, rank, reviewId, "at", ingest_seq FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY app_id ORDER BY "at" DESC, ingest_seq) AS INTEGER) AS rank
    FROM store_reviews)
WHERE rank <= 400"""

TAG_APPS_SQL = """
SELECT DISTINCT s.ingest_seq, s.app_id, c.app_name
FROM store_reviews s JOIN app_catalog c ON c.app_id = s.app_id"""

REVIEW_COUNTS_SQL = """
SELECT app_name, count(*) AS reviews FROM store_reviews GROUP BY app_name
UNION ALL
SELECT NULL, count(*) FROM store_reviews"""

DEDUPE_REPORT_SQL = """
WITH d AS (SELECT app_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM store_reviews) GROUP BY app_id)
SELECT s.app_id, count(*) AS raw_rows,
       count(DISTINCT reviewId) + max(CASE WHEN reviewId IS NULL THEN 1 ELSE 0 END) AS kept_rows,
       count(*) - (count(DISTINCT reviewId) + max(CASE WHEN reviewId IS NULL THEN 1 ELSE 0 END)) AS removed_rows,
       count(*) - any_value(d.distinct_rows) AS copy_rows
FROM store_reviews s JOIN d ON d.app_id = s.app_id
GROUP BY s.app_id"""

BANK_FROM_FILENAME_SQL = """
SELECT coalesce(bank,
         CASE WHEN strpos(file_name, '_reviews_') > 0 THEN split_part(file_name, '_reviews_', 1)
              WHEN suffix(file_name, '_reviews.csv') THEN left(file_name, length(file_name) - 12)
              ELSE file_name END) AS bank,
       rating, review_date, review_text, review_id, source, file_name
FROM review_exports"""

COMBINE_REVIEWS_SQL = """
SELECT bank, rating, review_date, review_text, review_id, source, file_name,
       CAST(NULL AS DOUBLE) AS sentiment_score, CAST(NULL AS VARCHAR) AS sentiment_label
FROM review_exports
UNION ALL
SELECT bank, CAST(rating AS VARCHAR), strftime(review_date, '%Y-%m-%d'), review_text, review_id, source,
       file_name, sentiment_score, sentiment_label
FROM scored_reviews"""
