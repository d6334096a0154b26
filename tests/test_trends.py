"""Edits of a review, releases, months and bootstrap bands on small made-up tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from reviewlens.operators import trends


def test_history_has_a_version_for_every_change(spark):
    records = spark.createDataFrame(
        [("x", "r", "A", 1.0, 1), ("x", "r", "B", 1.0, 3), ("x", "r", "B", 1.0, 3), ("x", "r", "B", 1.0, 4), ("x", "r", "A", 1.0, 7),
         ("x", "r", None, 1.0, 8), ("x", "r", None, 1.0, 9), ("x", "r", None, None, 10), ("y", "r", None, None, 2), ("x", None, "A", 1.0, 5)],
        "app_id string, reviewId string, content string, score double, ingest_seq long")
    found = trends.review_history(records).select("app_id", "version", "content", "score", "from_seq", "to_seq").collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[1])) == [
        ("x", 1, "A", 1.0, 1, 3), ("x", 2, "B", 1.0, 3, 7), ("x", 3, "A", 1.0, 7, 8), ("x", 4, None, 1.0, 8, 10),
        ("x", 5, None, None, 10, None), ("y", 1, None, None, 2, None)]


def test_releases_are_ordered_by_number(spark):
    long = "9" * 40 + ".0.0"
    names = ["3.11.4", "3.9.0", "3.1.0", "3.01.0", long, "0.0.0", "3.9", "3.9.0\n", "3.9.0-beta", "٣.1.0", None]
    found = trends.release_ratings(spark.createDataFrame(
        [("x", name, 1.0 + i % 2) for i, name in enumerate(names)] + [("x", "4.0.0", None)],
        "app_id string, reviewCreatedVersion string, score double")).collect()
    assert {r.release: r.previous_release for r in found} == {
        "0.0.0": None, "3.01.0": "0.0.0", "3.1.0": "3.01.0", "3.9.0": "3.1.0", "3.11.4": "3.9.0", long: "3.11.4"}


def test_months_without_reviews_appear(spark):
    day = dt.date
    scored = spark.createDataFrame(
        [("x", day(2024, 11, 30), 0.5, "POSITIVE"), ("x", day(2025, 2, 1), None, None), ("x", day(2025, 3, 31), -1.0, "NEGATIVE"),
         ("x", None, 1.0, "POSITIVE"), (None, day(2025, 1, 1), 1.0, "POSITIVE"), ("y", day(2025, 1, 5), 0.7, "positive")],
        "bank string, review_date date, sentiment_score double, sentiment_label string")
    found = trends.monthly_sentiment(scored).orderBy("bank", "month").collect()
    assert [tuple(r) for r in found] == [
        ("x", day(2024, 11, 1), 1, 0.5, 100.0, None), ("x", day(2024, 12, 1), 0, None, None, 0.5), ("x", day(2025, 1, 1), 0, None, None, None),
        ("x", day(2025, 2, 1), 1, None, 0.0, None), ("x", day(2025, 3, 1), 1, -1.0, 0.0, None), ("y", day(2025, 1, 1), 1, 0.7, 0.0, None)]


def test_bootstrap_band(spark):
    rng = np.random.default_rng(2)
    groups = {("x", 1): rng.normal(0.2, 1, 400), ("x", 5): rng.choice([-1.0, 1.0], 300, p=[0.1, 0.9]), ("y", 1): np.array([0.5]),
              ("y", None): np.array([0.1, 0.3, 0.3]), ("z", 2): np.full(30, 0.1)}
    rows = [(bank, rating, float(v)) for (bank, rating), values in groups.items() for v in values] + [(None, 1, 0.5), ("x", 1, None)]
    scored = spark.createDataFrame(rows, "bank string, rating int, sentiment_score double")
    found = {(r.bank, r.rating): r for r in trends.sentiment_bootstrap_band(scored).collect()}
    again = trends.sentiment_bootstrap_band(scored.repartition(7, F.rand(1))).collect()
    assert found.keys() == groups.keys()
    for row in again:
        assert np.allclose([v or 0 for v in row[2:]], [v or 0 for v in found[row.bank, row.rating][2:]], atol=1e-9)
    for key, values in groups.items():
        _, _, n, mean, low, high = found[key]
        assert n == len(values) and np.isclose(mean, values.mean())
        if n == 1:
            assert low is None and high is None
            continue
        assert values.min() <= low + 1e-9 and low <= mean <= high and high <= values.max() + 1e-9
        if n >= 20:
            means = rng.choice(values, (20000, n)).mean(axis=1)
            for beyond, at_least in ((means < low - 1e-9, means <= low + 1e-9), (means > high + 1e-9, means >= high - 1e-9)):
                assert beyond.mean() <= 0.06 and at_least.mean() >= 0.005


def test_complaints_that_rose(spark):
    day = dt.date
    rows = [("x", "Crash crash login", 1, day(2025, 6, 30)), ("x", "crash", 2, day(2025, 4, 2)), ("x", "login slow", 1, day(2025, 4, 1)),
            ("x", "", 1, day(2025, 1, 1)), ("x", "crash", 5, day(2025, 1, 1)), ("y", "crash", 1, day(2025, 6, 1)), ("z", "slow", 0, day(2025, 6, 1))]
    reviews = spark.createDataFrame(rows, "app_id string, content string, score int, at date")
    assert [tuple(r) for r in trends.rising_complaints(reviews).collect()] == [("x", 1, "crash", 2, 1.0, 0.0, 1.0)]
    assert trends.rising_complaints(reviews.limit(0)).count() == 0


def test_replies_are_compared_with_edits(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 9)]
    rows = [("x", "answered", 1, t[0], None, 1.0), ("x", "answered", 2, t[2], t[2], 2.0), ("x", "answered", 3, t[4], t[6], 5.0),
            ("x", "answered", 3, t[4], t[6], 5.0), ("x", "no later record", 4, t[0], t[1], 1.0), ("x", "edited", 5, t[0], None, 4.0),
            ("x", "edited", 6, t[1], None, 3.0), ("x", "fetched once", 7, t[1], None, 3.0), ("x", "fetched once", 7, t[1], None, 3.0),
            ("x", "unrated", 8, t[1], None, None), ("x", "unrated", 9, t[1], None, 3.0), ("x", None, 10, t[1], None, 3.0),
            ("y", "alone", 11, t[1], None, 3.0)]
    records = spark.createDataFrame(rows, "app_id string, reviewId string, ingest_seq long, at timestamp_ntz, repliedAt timestamp_ntz, score double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in trends.reply_effect(records).collect()}
    assert found == {("x", True): (2, 1, 3.0, 1.0), ("x", False): (3, 1, -1.0, 0.0), ("y", False): (1, 0, None, None)}
