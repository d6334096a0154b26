"""Physical plans keep the properties the jobs rely on at scale."""

import os

from reviewlens.operators import cleaning as cl
from reviewlens.queries import cleaning, sentiment, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_each_key_before_the_shuffle(spark, data_root):
    plan = _plan(cleaning.dedupe_reviews(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_newest_reviews_limit_each_app_before_the_shuffle(spark, data_root):
    raw = cleaning.read_raw_reviews(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(cl.latest_reviews(raw, 400))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summary_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(sentiment.sentiment_summary(spark, os.path.join(data_root, "sf0.001")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "review_text" not in schema and "file_name" not in schema
    assert "partial_" in plan


def test_scoring_pipeline_has_no_python_stage(spark, data_root):
    plan = _plan(sentiment.raw_to_sentiment_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_counting_terms_works_each_text_out_once(spark, data_root):
    df = text.ngram_terms(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.maxPlanStringLength", 10_000_000)
    try:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxPlanStringLength")
    assert plan.count("regexp_replace") == 1
    assert _plan(df).count("Exchange hashpartitioning") == 1
