"""Named jobs for review text: normalisation, tokens, lemmas, n-grams,
vocabularies, TF-IDF keywords and themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.operators import terms as tm
from reviewlens.operators import themes as th
from reviewlens.queries.common import raw_reviews, records, table
from reviewlens.queries.sql_parts import (WS_RE, content_cte, keyword_tokens_sql, normalized_sql,
                                          terms_cte, tfidf_cte)
from reviewlens.session import materialize, spread


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Per record: lower-case text with non-letters as spaces."""
    return records(spark, base, "content").select("ingest_seq", tx.normalize_text("content").alias("normalized"))


def keyword_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per record: keyword tokens used for word counts."""
    return records(spark, base, "content").select("ingest_seq", tx.keyword_tokens("content").alias("tokens"))


def content_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per record: content words without stop words and short tokens."""
    recs = records(spark, base, "content")
    return tm.content_tokens(recs, table(spark, base, "stop_words")).select("ingest_seq", "tokens")


def _record_docs(spark: SparkSession, base: str, recs: DataFrame | None = None) -> DataFrame:
    recs = records(spark, base, "content") if recs is None else recs
    return tm.clean_text(recs, table(spark, base, "stop_words"), table(spark, base, "lemmas"))


def lemmatize(spark: SparkSession, base: str) -> DataFrame:
    """Per record: lemmatised content words and the cleaned text."""
    return _record_docs(spark, base).select("ingest_seq", "tokens", "cleaned_text")


def drop_empty_text(spark: SparkSession, base: str) -> DataFrame:
    """Records whose cleaned text is not blank (fails when none is left)."""
    return tm.drop_empty_text(_record_docs(spark, base)).select("ingest_seq", "cleaned_text")


def _record_corpus(spark: SparkSession, base: str) -> DataFrame:
    docs = tm.drop_empty_text(_record_docs(spark, base))
    return tm.with_terms(docs).select("ingest_seq", "terms")


def ngram_terms(spark: SparkSession, base: str) -> DataFrame:
    """Per record: counts of its unigram and bigram terms.

    The texts are shuffled by record, so that neither collapsing copies nor
    counting shuffles the terms, which are many times as large."""
    recs = raw_reviews(spark, base).select("ingest_seq", "content").repartition("ingest_seq").distinct()
    docs = tm.with_terms(_record_docs(spark, base, recs))
    return tm.ngram_counts(docs, ["ingest_seq"]).select("ingest_seq", "term", "count")


def vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent terms of the record corpus."""
    return tm.vocabulary(_record_corpus(spark, base), 100)


def tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each record."""
    corpus = materialize(_record_corpus(spark, base), "corpus")
    vocab = tm.vocabulary(corpus, 100)
    return tm.tfidf_weights(corpus, vocab, ["ingest_seq"])


def export_corpus(spark: SparkSession, base: str, extra=()) -> DataFrame:
    """Exported reviews as documents: every row one document, cleaned and
    lemmatised, blank ones dropped, with terms and a row key."""
    exports = spread(table(spark, base, "review_exports")).withColumn("doc_id", F.monotonically_increasing_id())
    cleaned = tm.clean_text(exports.select("doc_id", *extra, F.coalesce("review_text", F.lit("")).alias("text")),
                            table(spark, base, "stop_words"), table(spark, base, "lemmas"), text="text")
    return tm.with_terms(tm.drop_empty_text(cleaned))


def top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten terms with the highest summed TF-IDF weight over the exports."""
    corpus = export_corpus(spark, base)
    vocab = tm.vocabulary(corpus, 100)
    return tm.top_keywords(tm.tfidf_weights(corpus, vocab, ["doc_id"]), 10)


def top_keywords_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Top ten TF-IDF keywords of each export file as its own corpus."""
    corpus = export_corpus(spark, base, extra=("file_name",))
    vocab = tm.vocabulary(corpus, 100, by=["file_name"])
    weights = tm.tfidf_weights(corpus, vocab, ["doc_id"], by=["file_name"])
    return tm.top_keywords(weights, 10, by=["file_name"])


def theme_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 500-term vocabulary of the export corpus used by the theme model."""
    return tm.vocabulary(export_corpus(spark, base), 500)


def _themes(spark: SparkSession, base: str):
    corpus = export_corpus(spark, base, extra=("bank", "review_id", "file_name"))
    model, feats = th.fit_themes(corpus, k=5, max_features=500, seed=42, max_iter=300)
    return model, feats


def cluster_themes(spark: SparkSession, base: str) -> DataFrame:
    """Each non-blank exported review with its zero-based theme (k = 5)."""
    model, feats = _themes(spark, base)
    return th.assign_themes(model, feats).select("bank", "review_id", "file_name", "text", "theme")


def theme_terms(spark: SparkSession, base: str) -> DataFrame:
    """The ten heaviest centroid terms of each theme."""
    model, _ = _themes(spark, base)
    return th.theme_terms(spark, model, 10)


def theme_new_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The nearest existing theme of each exported review that has none yet."""
    corpus = export_corpus(spark, base, extra=("review_id", "file_name"))
    return th.nearest_themes(corpus, table(spark, base, "review_themes")).select("review_id", "file_name", "theme", "distance")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_RECORDS = "(SELECT DISTINCT ingest_seq, content FROM store_reviews)"

NORMALIZE_TEXT_SQL = f"""
SELECT ingest_seq, {normalized_sql("content")} AS normalized FROM {_RECORDS}"""

KEYWORD_TOKENS_SQL = f"""
SELECT ingest_seq, {keyword_tokens_sql("content")} AS tokens FROM {_RECORDS}"""

_RECORD_DOCS = f"WITH recs AS {_RECORDS}, {content_cte('recs', 'ingest_seq', 'content')}"

CONTENT_TOKENS_SQL = f"""
WITH recs AS {_RECORDS},
_ct_raw AS (
    SELECT ingest_seq AS k, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
    FROM (SELECT ingest_seq, string_split_regex({normalized_sql("content")}, '[{WS_RE}]+') AS toks FROM recs)
),
kept AS (
    SELECT k, list(tok ORDER BY pos) AS tokens FROM _ct_raw
    WHERE length(tok) > 2 AND tok NOT IN (SELECT word FROM stop_words) GROUP BY k
)
SELECT r.ingest_seq, coalesce(kept.tokens, []::VARCHAR[]) AS tokens
FROM recs r LEFT JOIN kept ON kept.k = r.ingest_seq"""

LEMMATIZE_SQL = f"""
{_RECORD_DOCS}
SELECT k AS ingest_seq, tokens, cleaned_text FROM lemmatized"""

DROP_EMPTY_TEXT_SQL = f"""
{_RECORD_DOCS}
SELECT k AS ingest_seq, cleaned_text FROM lemmatized WHERE cleaned_text <> ''"""

NGRAM_TERMS_SQL = f"""
{_RECORD_DOCS}, {terms_cte()}
SELECT k AS ingest_seq, term, count(*) AS count FROM terms GROUP BY k, term"""

VOCABULARY_SQL = f"""
{_RECORD_DOCS}, {tfidf_cte()}
SELECT CAST(rank AS INTEGER) AS rank, term, occurrences FROM vocab"""

TFIDF_WEIGHTS_SQL = f"""
{_RECORD_DOCS}, {tfidf_cte()}
SELECT k AS ingest_seq, term, weight FROM weights"""

_EXPORT_DOCS = ("WITH exports AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM review_exports), "
                + content_cte("exports", "rid", "coalesce(review_text, '')"))

_EXPORT_FILE_DOCS = (_EXPORT_DOCS + ", lemmatized_files AS (SELECT l.*, e.file_name FROM lemmatized l "
                     "JOIN exports e ON e.rid = l.k)")

TOP_KEYWORDS_SQL = f"""
{_EXPORT_DOCS}, {tfidf_cte()}
SELECT CAST(rank AS INTEGER) AS rank, term, score FROM (
    SELECT term, score, row_number() OVER (ORDER BY round(score, 12) DESC, term) AS rank
    FROM (SELECT term, sum(weight) AS score FROM weights GROUP BY term))
WHERE rank <= 10"""

TOP_KEYWORDS_PER_FILE_SQL = f"""
{_EXPORT_FILE_DOCS}, {tfidf_cte("lemmatized_files", "file_name")}
SELECT c AS file_name, CAST(rank AS INTEGER) AS rank, term, score FROM (
    SELECT c, term, score, row_number() OVER (PARTITION BY c ORDER BY round(score, 12) DESC, term) AS rank
    FROM (SELECT c, term, sum(weight) AS score FROM weights GROUP BY c, term))
WHERE rank <= 10"""

THEME_VOCABULARY_SQL = f"""
{_EXPORT_DOCS}, {tfidf_cte(features=500)}
SELECT CAST(rank AS INTEGER) AS rank, term, occurrences FROM vocab"""

THEME_NEW_REVIEWS_SQL = f"""
{_EXPORT_DOCS}, {terms_cte()},
docs AS MATERIALIZED (
    SELECT l.k, e.review_id, e.file_name, t.theme FROM lemmatized l JOIN exports e ON e.rid = l.k
    LEFT JOIN review_themes t ON t.review_id = e.review_id WHERE cleaned_text <> ''),
counts AS MATERIALIZED (SELECT k, term, theme IS NOT NULL AS old, count(*) AS tf FROM terms JOIN docs USING (k) GROUP BY ALL),
vocab AS (SELECT term, count(*) AS df FROM counts WHERE old GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 500),
raw AS (
    SELECT k, term, tf * (ln((1 + (SELECT count(*) FROM docs WHERE theme IS NOT NULL)) / (1 + df)) + 1) AS w
    FROM counts JOIN vocab USING (term)),
weights AS MATERIALIZED (SELECT k, term, w / sqrt(sum(w * w) OVER (PARTITION BY k)) AS w FROM raw),
sizes AS (SELECT theme, count(*) AS n FROM docs WHERE theme IS NOT NULL GROUP BY theme),
centres AS MATERIALIZED (
    SELECT theme, term, sum(w) / any_value(n) AS c FROM weights JOIN docs USING (k) JOIN sizes USING (theme) GROUP BY theme, term),
lengths AS (SELECT theme, coalesce(sum(c * c), 0) AS cc FROM sizes LEFT JOIN centres USING (theme) GROUP BY theme),
shared AS (SELECT k, c.theme, sum(w * c) AS wc FROM weights JOIN centres c USING (term) GROUP BY ALL),
own AS (SELECT k, sum(w * w) AS ww FROM weights GROUP BY k),
distances AS (
    SELECT d.k, l.theme, sqrt(greatest(coalesce(ww, 0) + cc - 2 * coalesce(wc, 0), 0)) AS distance
    FROM docs d CROSS JOIN lengths l LEFT JOIN own ON own.k = d.k LEFT JOIN shared s ON s.k = d.k AND s.theme = l.theme
    WHERE d.theme IS NULL),
nearest AS (SELECT k, theme, distance FROM distances QUALIFY row_number() OVER (PARTITION BY k ORDER BY round(distance, 12), theme) = 1)
SELECT review_id, file_name, n.theme, distance FROM docs d LEFT JOIN nearest n ON n.k = d.k WHERE d.theme IS NULL"""
