"""Named jobs over scored reviews: shares, chart figures, word counts,
drivers and pain points, recommendations and bias checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import insights as ins
from reviewlens.operators import summary as sm
from reviewlens.queries.common import table
from reviewlens.queries.sentiment import BEST_BANK_SQL
from reviewlens.queries.sql_parts import keyword_tokens_sql, polarity_cte
from reviewlens.session import materialize, spread


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "scored_reviews")


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return spread(_scored(spark, base))


def rating_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each star rating."""
    return sm.value_shares(_scored(spark, base), "rating").select("rating", "reviews", "share")


def label_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each sentiment label."""
    return sm.value_shares(_scored(spark, base), "sentiment_label").select(
        "sentiment_label", "reviews", "share")


def mean_review_length(spark: SparkSession, base: str) -> DataFrame:
    """Mean length of non-empty review texts."""
    return sm.mean_review_length(_scored(spark, base))


def sentiment_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact box-plot figures of sentiment per bank."""
    return sm.sentiment_box_stats(_scored(spark, base))


def approx_sentiment_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Approximate sentiment quartiles per bank with bounded memory."""
    return sm.approx_sentiment_box_stats(_scored(spark, base))


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per bank and star rating."""
    return sm.rating_distribution(_scored(spark, base)).select("bank", "rating", "reviews")


def sentiment_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean sentiment per bank and rating with a 95% band."""
    return sm.sentiment_trend(_scored(spark, base))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every keyword token over all review texts."""
    return sm.word_counts(_texts(spark, base))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Approximate twenty most mentioned keyword tokens."""
    return sm.approx_top_words(_texts(spark, base), 20)


def drivers_and_pain_points(spark: SparkSession, base: str) -> DataFrame:
    """Top ten words of clearly positive and clearly negative reviews."""
    return ins.drivers_and_pain_points(_texts(spark, base), table(spark, base, "lexicon"), 10)


def drivers_and_pain_points_per_bank(spark: SparkSession, base: str) -> DataFrame:
    """Top ten driver and pain-point words of each bank."""
    return ins.drivers_and_pain_points(_texts(spark, base), table(spark, base, "lexicon"), 10,
                                       by=("bank",))


def word_weights(spark: SparkSession, base: str) -> DataFrame:
    """Word-cloud weight of each top driver and pain-point word."""
    top = ins.drivers_and_pain_points(_texts(spark, base), table(spark, base, "lexicon"), 10)
    return ins.word_weights(top)


def recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Advice lines from top words and the best-rated bank."""
    # Stored first: a join with the rules would otherwise filter, and so score, the texts twice.
    top = materialize(ins.drivers_and_pain_points(_texts(spark, base), table(spark, base, "lexicon"), 10), "top-words")
    return ins.recommendations(top, table(spark, base, "advice_rules"), sm.best_bank(_scored(spark, base)))


def bias_flags(spark: SparkSession, base: str) -> DataFrame:
    """The three skew checks over all reviews."""
    return sm.bias_flags(_scored(spark, base))


def bias_flags_per_bank(spark: SparkSession, base: str) -> DataFrame:
    """The three skew checks per bank."""
    return sm.bias_flags(_scored(spark, base), by="bank")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

RATING_SHARES_SQL = """
SELECT rating, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM scored_reviews WHERE rating IS NOT NULL GROUP BY rating"""

LABEL_SHARES_SQL = """
SELECT sentiment_label, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM scored_reviews WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""

MEAN_REVIEW_LENGTH_SQL = """
SELECT count(*) AS reviews, avg(length(review_text)) AS mean_length
FROM scored_reviews WHERE review_text IS NOT NULL AND review_text <> ''"""

RATING_DISTRIBUTION_SQL = """
SELECT bank, rating, count(*) AS reviews FROM scored_reviews WHERE bank IS NOT NULL GROUP BY bank, rating"""

SENTIMENT_TREND_SQL = """
SELECT bank, rating, n, mean_sentiment,
       CASE WHEN n >= 2 THEN mean_sentiment - 1.96 * sd / sqrt(n) END AS ci_low,
       CASE WHEN n >= 2 THEN mean_sentiment + 1.96 * sd / sqrt(n) END AS ci_high
FROM (SELECT bank, rating, count(*) AS n, avg(sentiment_score) AS mean_sentiment,
             stddev_samp(sentiment_score) AS sd
      FROM scored_reviews WHERE bank IS NOT NULL AND sentiment_score IS NOT NULL
      GROUP BY bank, rating)"""

SENTIMENT_BOX_STATS_SQL = """
WITH s AS (SELECT bank, sentiment_score AS x FROM scored_reviews
           WHERE bank IS NOT NULL AND sentiment_score IS NOT NULL),
q AS (SELECT bank, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM s GROUP BY bank)
SELECT q.bank, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median,
       any_value(q.q3) AS q3,
       min(s.x) FILTER (WHERE s.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.x) FILTER (WHERE s.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.x < q.q1 - 1.5 * (q.q3 - q.q1) OR s.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN s ON s.bank = q.bank GROUP BY q.bank"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS mentions
FROM (SELECT unnest({keyword_tokens_sql("review_text")}) AS word FROM scored_reviews)
GROUP BY word"""


def _bias_sql(by: str | None) -> str:
    keys = f"{by}, " if by else ""
    where = f"WHERE {by} IS NOT NULL" if by else ""
    group = f"GROUP BY {by}" if by else ""
    metrics = f"""
    SELECT {keys}
           coalesce(count(*) FILTER (WHERE rating = 1) / nullif(count(rating), 0), 0.0) AS one_star,
           coalesce(count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') / nullif(count(sentiment_label), 0), 0.0)
               AS negative,
           avg(length(review_text)) FILTER (WHERE review_text IS NOT NULL AND review_text <> '') AS len
    FROM scored_reviews {where} {group}"""
    return f"""
WITH m AS ({metrics})
SELECT {keys}'one_star_share' AS "check", CAST(one_star AS DOUBLE) AS metric, 0.4::DOUBLE AS threshold,
       one_star > 0.4 AS flagged FROM m
UNION ALL
SELECT {keys}'negative_share', CAST(negative AS DOUBLE), 0.6, negative > 0.6 FROM m
UNION ALL
SELECT {keys}'mean_review_length', CAST(len AS DOUBLE), 50.0, coalesce(len < 50, false) FROM m"""


BIAS_FLAGS_SQL = _bias_sql(None)

BIAS_FLAGS_PER_BANK_SQL = _bias_sql("bank")


def _drivers_sql(by: str | None) -> str:
    keys = f"{by}, " if by else ""
    where = f"WHERE {by} IS NOT NULL" if by else ""
    part = f"PARTITION BY {by}, cohort" if by else "PARTITION BY cohort"
    return f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM scored_reviews {where}),
{polarity_cte("docs", "rid", "review_text")},
tagged AS (
    SELECT d.*, CASE WHEN p.polarity > 0.2 THEN 'driver' WHEN p.polarity < -0.2 THEN 'pain_point' END AS cohort
    FROM docs d JOIN polarity p ON p.k = d.rid
),
counts AS (
    SELECT {keys}cohort, word, count(*) AS mentions
    FROM (SELECT {keys}cohort, unnest({keyword_tokens_sql("review_text")}) AS word
          FROM tagged WHERE cohort IS NOT NULL)
    GROUP BY {keys}cohort, word
)
SELECT {keys}cohort, rank, word, mentions FROM (
    SELECT *, CAST(row_number() OVER ({part} ORDER BY mentions DESC, word) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10"""


DRIVERS_AND_PAIN_POINTS_SQL = _drivers_sql(None)

DRIVERS_AND_PAIN_POINTS_PER_BANK_SQL = _drivers_sql("bank")

WORD_WEIGHTS_SQL = f"""
SELECT cohort, word, mentions / max(mentions) OVER (PARTITION BY cohort) AS weight
FROM ({DRIVERS_AND_PAIN_POINTS_SQL})"""

RECOMMENDATIONS_SQL = f"""
WITH top AS ({DRIVERS_AND_PAIN_POINTS_SQL}),
fired AS (
    SELECT r.rule_id, min(r.message) AS message FROM advice_rules r
    WHERE EXISTS (SELECT 1 FROM top t WHERE t.cohort = r.cohort AND t.word = r.word)
    GROUP BY r.rule_id
),
best AS ({BEST_BANK_SQL}),
lines AS (
    SELECT 0 AS part, rule_id, CAST(NULL AS VARCHAR) AS bank, message FROM fired
    UNION ALL
    SELECT 1, NULL, bank, 'Adopt the practices of ' || bank || ', which has the highest mean sentiment.'
    FROM best
)
SELECT CAST(row_number() OVER (ORDER BY part, rule_id) AS INTEGER) AS line, rule_id, bank, message FROM lines"""
