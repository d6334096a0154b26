"""The approximate jobs stay within their stated error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from reviewlens.queries import cleaning, insights


def test_approx_distinct_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    est = {r.app_id: r.distinct_reviews for r in cleaning.approx_distinct_reviews_per_app(spark, base).collect()}
    raw = cleaning.read_raw_reviews(spark, base)
    exact = {r.app_id: r.n for r in raw.groupBy("app_id").agg(F.count_distinct("reviewId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for app, n in exact.items():
        assert abs(est[app] - n) <= 0.05 * n


def test_approx_quartiles_rank_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scored = spark.read.parquet(os.path.join(base, "scored_reviews.parquet"))
    values = {}
    for r in scored.filter("bank IS NOT NULL AND sentiment_score IS NOT NULL").select("bank", "sentiment_score").collect():
        values.setdefault(r.bank, []).append(r.sentiment_score)
    got = insights.approx_sentiment_box_stats(spark, base).collect()
    assert {r.bank for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.bank])
        n = len(xs)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks, "the estimate must be one of the scores"
            # When p * n falls half-way between two ranks no score is nearer than
            # 0.5, which exceeds 0.01 * n for banks of fewer than 50 scores.
            assert min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 0.5) + 1e-9


def test_approx_top_words_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r.word: r.mentions for r in insights.word_counts(spark, base).collect()}
    total = sum(exact.values())
    est = {r.word: r.mentions_estimate for r in insights.approx_top_words(spark, base).collect()}
    assert len(est) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[19]
    for w, m in est.items():
        assert abs(m - exact[w]) <= 0.001 * total
        assert exact[w] >= twentieth - 0.002 * total
    for w, c in exact.items():
        if c > twentieth + 0.002 * total:
            assert w in est
