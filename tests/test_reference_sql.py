"""Every job with an exact answer agrees with its reference SQL, run by
DuckDB over the same tables, on the small scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

import os

import pytest

import oracle
from reviewlens.queries import cleaning, insights, pipelines, sentiment, text, trends, warehouse

CASES = [
    (sentiment.sentiment_summary, sentiment.SENTIMENT_SUMMARY_SQL),
    (sentiment.sentiment_summary_per_file, sentiment.SENTIMENT_SUMMARY_PER_FILE_SQL),
    (sentiment.bank_sentiment, sentiment.BANK_SENTIMENT_SQL),
    (sentiment.best_bank, sentiment.BEST_BANK_SQL),
    (sentiment.lexicon_polarity, sentiment.LEXICON_POLARITY_SQL),
    (sentiment.classify_sentiment, sentiment.CLASSIFY_SENTIMENT_SQL),
    (sentiment.signed_sentiment, sentiment.SIGNED_SENTIMENT_SQL),
    (sentiment.polarity_cohorts, sentiment.POLARITY_COHORTS_SQL),
    (sentiment.raw_to_sentiment_summary, sentiment.RAW_TO_SENTIMENT_SUMMARY_SQL),
    (cleaning.read_raw_reviews, cleaning.READ_RAW_REVIEWS_SQL),
    (cleaning.dedupe_reviews, cleaning.DEDUPE_REVIEWS_SQL),
    (cleaning.fill_missing, cleaning.FILL_MISSING_SQL),
    (cleaning.normalize_dates, cleaning.NORMALIZE_DATES_SQL),
    (cleaning.strip_text, cleaning.STRIP_TEXT_SQL),
    (cleaning.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    (cleaning.prepare_export, cleaning.PREPARE_EXPORT_SQL),
    (cleaning.coerce_rating, cleaning.COERCE_RATING_SQL),
    (cleaning.latest_reviews, cleaning.LATEST_REVIEWS_SQL),
    (cleaning.tag_apps, cleaning.TAG_APPS_SQL),
    (cleaning.review_counts, cleaning.REVIEW_COUNTS_SQL),
    (cleaning.dedupe_report, cleaning.DEDUPE_REPORT_SQL),
    (cleaning.bank_from_filename, cleaning.BANK_FROM_FILENAME_SQL),
    (cleaning.combine_reviews, cleaning.COMBINE_REVIEWS_SQL),
    (insights.rating_shares, insights.RATING_SHARES_SQL),
    (insights.label_shares, insights.LABEL_SHARES_SQL),
    (insights.mean_review_length, insights.MEAN_REVIEW_LENGTH_SQL),
    (insights.sentiment_box_stats, insights.SENTIMENT_BOX_STATS_SQL),
    (insights.rating_distribution, insights.RATING_DISTRIBUTION_SQL),
    (insights.sentiment_trend, insights.SENTIMENT_TREND_SQL),
    (insights.word_counts, insights.WORD_COUNTS_SQL),
    (insights.drivers_and_pain_points, insights.DRIVERS_AND_PAIN_POINTS_SQL),
    (insights.drivers_and_pain_points_per_bank, insights.DRIVERS_AND_PAIN_POINTS_PER_BANK_SQL),
    (insights.word_weights, insights.WORD_WEIGHTS_SQL),
    (insights.recommendations, insights.RECOMMENDATIONS_SQL),
    (insights.bias_flags, insights.BIAS_FLAGS_SQL),
    (insights.bias_flags_per_bank, insights.BIAS_FLAGS_PER_BANK_SQL),
    (text.normalize_text, text.NORMALIZE_TEXT_SQL),
    (text.keyword_tokens, text.KEYWORD_TOKENS_SQL),
    (text.content_tokens, text.CONTENT_TOKENS_SQL),
    (text.lemmatize, text.LEMMATIZE_SQL),
    (text.drop_empty_text, text.DROP_EMPTY_TEXT_SQL),
    (text.ngram_terms, text.NGRAM_TERMS_SQL),
    (text.vocabulary, text.VOCABULARY_SQL),
    (text.tfidf_weights, text.TFIDF_WEIGHTS_SQL),
    (text.top_keywords, text.TOP_KEYWORDS_SQL),
    (text.top_keywords_per_file, text.TOP_KEYWORDS_PER_FILE_SQL),
    (text.theme_vocabulary, text.THEME_VOCABULARY_SQL),
    (warehouse.upsert_banks, warehouse.UPSERT_BANKS_SQL),
    (warehouse.attach_bank_id, warehouse.ATTACH_BANK_ID_SQL),
    (pipelines.ingest_reviews, pipelines.INGEST_REVIEWS_SQL),
    (pipelines.write_reviews_by_app, pipelines.WRITE_REVIEWS_BY_APP_SQL),
    (pipelines.write_scored_table, pipelines.WRITE_SCORED_TABLE_SQL),
    (pipelines.analyze_sentiment, pipelines.ANALYZE_SENTIMENT_SQL),
    (pipelines.insights_report, pipelines.INSIGHTS_REPORT_SQL),
    (trends.review_history, trends.REVIEW_HISTORY_SQL),
    (trends.release_ratings, trends.RELEASE_RATINGS_SQL),
    (trends.monthly_sentiment, trends.MONTHLY_SENTIMENT_SQL),
    (trends.bank_theme_sentiment, trends.BANK_THEME_SENTIMENT_SQL),
    (trends.rising_complaints, trends.RISING_COMPLAINTS_SQL),
    (trends.reply_effect, trends.REPLY_EFFECT_SQL),
    (pipelines.consolidate_exports, pipelines.CONSOLIDATE_EXPORTS_SQL),
    (sentiment.compare_sentiment_scorers, sentiment.COMPARE_SENTIMENT_SCORERS_SQL),
    (text.theme_new_reviews, text.THEME_NEW_REVIEWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    problem = oracle.diff(job(spark, base), oracle.duck(base), sql)
    assert problem is None, problem
