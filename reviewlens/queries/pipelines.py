"""Named jobs for the end-to-end steps: collection, sentiment, themes,
insights and persisted tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import pipelines as pl
from reviewlens.queries.insights import BIAS_FLAGS_SQL, RECOMMENDATIONS_SQL
from reviewlens.queries.sentiment import SUMMARY_AGGS_SQL
from reviewlens.queries.sql_parts import WS_CHARS, polarity_cte
from reviewlens.queries.common import raw_reviews, table
from reviewlens.session import new_work_dir, spread
from reviewlens.sources import writers as wr


def ingest_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Collection step over the raw records: newest 400 per catalogued app,
    deduplicated, cleaned and exported, one output folder per app."""
    out = new_work_dir(spark, "ingest")
    return pl.ingest(raw_reviews(spark, base), table(spark, base, "app_catalog"), out, cap=400)


def consolidate_exports(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of each exported review, as one clean table."""
    return pl.consolidate_exports(table(spark, base, "review_exports"), os.path.join(new_work_dir(spark, "exports"), "reviews"))


def write_reviews_by_app(spark: SparkSession, base: str) -> DataFrame:
    """The collection step's rows written as one folder per app; returns
    each folder with its bank and row count."""
    rows = pl.collect_reviews(raw_reviews(spark, base), table(spark, base, "app_catalog"), cap=400)
    return wr.write_reviews_by_app(rows, new_work_dir(spark, "apps"))


def write_scored_table(spark: SparkSession, base: str) -> DataFrame:
    """Scored reviews written as header CSV and read back with their types."""
    path = new_work_dir(spark, "scored")
    scored = table(spark, base, "scored_reviews")
    wr.write_table(scored, path, fmt="csv")
    return wr.read_scored_table(spark, path, fmt="csv")


def analyze_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment step over the exports: score, write, summarise."""
    out = new_work_dir(spark, "sentiment")
    return pl.analyze_sentiment(spread(table(spark, base, "review_exports")), table(spark, base, "lexicon"),
                                os.path.join(out, "scored"))


def analyze_themes(spark: SparkSession, base: str) -> DataFrame:
    """Theme step over the exports; returns the keyword ranking and each
    theme's top terms as one table (section 'keyword' or 'theme')."""
    out = new_work_dir(spark, "themes")
    res = pl.analyze_themes(spread(table(spark, base, "review_exports")), table(spark, base, "stop_words"),
                            table(spark, base, "lemmas"), out)
    keywords = res.keywords.select(F.lit("keyword").alias("section"), F.lit(None).cast("int").alias("theme"),
                                   "rank", "term", F.col("score").alias("weight"))
    themes = res.theme_terms.select(F.lit("theme").alias("section"), "theme", "rank", "term", "weight")
    return keywords.unionByName(themes)


def insights_report(spark: SparkSession, base: str) -> DataFrame:
    """Insight step over scored reviews; returns the findings."""
    out = new_work_dir(spark, "insights")
    return pl.insights_report(spread(table(spark, base, "scored_reviews")), table(spark, base, "lexicon"),
                              table(spark, base, "advice_rules"), out)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

def collected_reviews_sql(cap: int | None) -> str:
    """Export rows of catalogued apps, optionally the newest ``cap`` per app first."""
    capped = "TRUE" if cap is None else f"_latest <= {cap}"
    return f"""
WITH tagged AS (
    SELECT s.* EXCLUDE (app_name), c.app_name,
           row_number() OVER (PARTITION BY s.app_id ORDER BY s."at" DESC, s.ingest_seq) AS _latest
    FROM store_reviews s JOIN app_catalog c ON c.app_id = s.app_id
),
first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY app_id, reviewId ORDER BY ingest_seq) AS _first
        FROM tagged WHERE {capped})
    WHERE _first = 1
)
SELECT app_name AS bank, CAST(trunc(coalesce(score, 0)) AS INTEGER) AS rating,
       CAST("at" AS DATE) AS review_date, trim(coalesce(content, ''), {WS_CHARS}) AS review_text,
       reviewId AS review_id, 'Google Play Store' AS source
FROM first"""


INGEST_REVIEWS_SQL = collected_reviews_sql(400)

WRITE_REVIEWS_BY_APP_SQL = f"""
SELECT regexp_replace(bank, '[^\\p{{L}}\\p{{N}}]', '_', 'g') AS folder, bank, count(*) AS reviews
FROM ({INGEST_REVIEWS_SQL}) GROUP BY bank"""

WRITE_SCORED_TABLE_SQL = "SELECT * FROM scored_reviews"

ANALYZE_SENTIMENT_SQL = f"""
WITH exports AS MATERIALIZED (
    SELECT row_number() OVER () AS rid,
           coalesce(bank, CASE WHEN strpos(file_name, '_reviews_') > 0 THEN split_part(file_name, '_reviews_', 1)
                               WHEN suffix(file_name, '_reviews.csv') THEN left(file_name, length(file_name) - 12)
                               ELSE file_name END) AS bank,
           coalesce(TRY_CAST(trunc(TRY_CAST(trim(rating) AS DOUBLE)) AS INTEGER), 0) AS rating,
           coalesce(review_text, '') AS review_text
    FROM review_exports),
{polarity_cte("exports", "rid", "review_text")},
scored AS (
    SELECT e.bank, e.rating,
           CASE WHEN p.polarity >= 0 THEN 1 ELSE -1 END * (0.5 + abs(p.polarity) / 2) AS sentiment_score,
           CASE WHEN p.polarity >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label
    FROM exports e JOIN polarity p ON p.k = e.rid
)
SELECT bank, rating, {SUMMARY_AGGS_SQL}
FROM scored WHERE bank IS NOT NULL GROUP BY bank, rating"""

INSIGHTS_REPORT_SQL = f"""
SELECT 'recommendation' AS kind, coalesce(CAST(rule_id AS VARCHAR), 'best_bank') AS item, bank
FROM ({RECOMMENDATIONS_SQL})
UNION ALL
SELECT 'bias', "check", CAST(NULL AS VARCHAR) FROM ({BIAS_FLAGS_SQL}) WHERE flagged"""

CONSOLIDATE_EXPORTS_SQL = r"""
WITH named AS (
    SELECT *, CASE WHEN strpos(file_name, '_reviews_') > 0 THEN split_part(file_name, '_reviews_', 1)
                   ELSE regexp_replace(file_name, '_reviews\.csv$', '') END AS name FROM review_exports),
usual AS (
    SELECT DISTINCT ON (name) name, bank AS usual
    FROM (SELECT name, bank, count(*) AS n FROM named WHERE bank IS NOT NULL GROUP BY name, bank) ORDER BY name, n DESC, bank),
filled AS (SELECT n.* REPLACE (coalesce(bank, usual, n.name) AS bank) FROM named n LEFT JOIN usual u ON u.name = n.name)
SELECT bank, coalesce(CAST(trunc(TRY_CAST(trim(rating) AS DOUBLE)) AS INTEGER), 0) AS rating, TRY_CAST(review_date AS DATE) AS review_date,
       review_text, review_id, source, file_name
FROM filled
QUALIFY row_number() OVER (PARTITION BY bank, review_id ORDER BY regexp_extract(file_name, '\d{8}_\d{6}') DESC,
    TRY_CAST(review_date AS DATE) DESC NULLS LAST, review_text DESC NULLS LAST, filled.rating DESC NULLS LAST,
    source DESC NULLS LAST, file_name DESC) = 1"""
