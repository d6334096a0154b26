"""Overlapping export files and the agreement of scorers with stars, on small
tables made up for the test."""

import datetime as dt
import itertools

import numpy as np

from reviewlens.operators import cleaning, summary

EXPORT = "bank string, rating string, review_date string, review_text string, review_id string, source string, file_name string"


def test_the_newest_file_gives_the_whole_row(spark):
    old, new, plain = "A_B_reviews_20240101_000000.csv", "A_B_reviews_20250101_000000.csv", "A_B_reviews.csv"
    rows = [("A B", "5", "2024-12-31", "later day, older file", "r1", "s", old), (None, None, None, None, "r1", None, new),
            ("A B", "5", "2024-12-31", "no stamp", "r1", "s", plain), ("A-B", "1", "2024-01-01", "other spelling", "r1", "s", old),
            ("A B", "4", "not a day", "b", "r2", None, old), ("A B", " 3.9", "2024-01-01", "a", "r2", None, old),
            ("A B", "3", None, "b", "r3", None, old), ("A B", "2", None, None, "r3", None, old), ("A B", "2", None, "b", "r3", None, old),
            (None, "1", "2024-01-01", "unknown bank", "r1", "s", "C_reviews.csv")]
    exports = spark.createDataFrame(rows + rows[:3], EXPORT)
    found = cleaning.newest_versions(cleaning.bank_of_file_group(exports))
    assert found.columns == exports.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[4])) == [
        ("A B", 0, None, None, "r1", None, new), ("A B", 3, dt.date(2024, 1, 1), "a", "r2", None, old), ("A B", 3, None, "b", "r3", None, old),
        ("A-B", 1, dt.date(2024, 1, 1), "other spelling", "r1", "s", old),
        ("C", 1, dt.date(2024, 1, 1), "unknown bank", "r1", "s", "C_reviews.csv")]
    assert cleaning.newest_versions(cleaning.bank_of_file_group(exports.limit(0))).count() == 0


def test_scorers_are_ranked_over_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(str(bank) if bank != "-" else None, int(rating), str(label), float(score)) for bank, rating, label, score in zip(
        rng.choice(["x", "y", "-"], 300), rng.integers(0, 6, 300), rng.choice(["POSITIVE", "NEGATIVE", "positive"], 300),
        rng.integers(-5, 6, 300) / 10)] + [("only good", 5, "POSITIVE", 0.1), ("unrated", 3, "POSITIVE", 0.1)]
    scored = spark.createDataFrame(rows, "bank string, rating int, label string, score double")
    found = {(r.bank, r.scorer): tuple(r)[2:] for r in summary.scorer_agreement(scored, {"one": ("label", "score")}).collect()}
    assert found.keys() == {(bank, "one") for bank in ("x", "y", "only good", None)}
    assert found["only good", "one"] == (1, 1.0, None)
    for bank in ("x", "y", None):
        rated = [r for r in rows if r[1] in (1, 2, 4, 5) and (bank is None or r[0] == bank)]
        pairs = [(g[3] > b[3]) + (g[3] == b[3]) / 2 for g, b in itertools.product(
            [r for r in rated if r[1] > 3], [r for r in rated if r[1] < 3])]
        fits = [(r[1] > 3) == (r[2] == "POSITIVE") for r in rated]
        assert np.allclose(found[bank, "one"], (len(rated), np.mean(fits), np.mean(pairs)))
