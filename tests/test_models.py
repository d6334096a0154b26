"""The stored network against a plain calculation, and the trained classifier on held-out reviews."""

import math
import os
import re

import pytest

from reviewlens.operators import models, sentiment
from reviewlens.queries import sentiment as jobs

# Made-up weights and texts for this test.
WEIGHTS = [("hidden", "good", "u", 3.0), ("hidden", "bad", "u", -2.5), ("hidden", "dont", "v", 1.5), ("hidden", "", "v", 0.25),
           ("output", "u", "positive", 2.0), ("output", "v", "positive", -1.0), ("output", "", "positive", 0.125)]
TEXTS = ["Good, good BAD", "don't", "don’t good", "nothing known", "", None, "ደህና good", "bad_good"]


@pytest.mark.parametrize("activation", ["tanh", "relu"])
def test_network_equals_a_plain_calculation(spark, activation):
    weights = spark.createDataFrame(WEIGHTS, "layer string, input string, output string, weight double")
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, review_text string")
    found = sentiment.classify_with_model(texts, models.network_loader(weights, activation), batch_size=3).collect()
    weight = {row[:3]: row[3] for row in WEIGHTS}
    squash = math.tanh if activation == "tanh" else lambda z: max(z, 0.0)
    assert len(found) == len(TEXTS)
    for row in found:
        words = re.findall(r"[^\W_]+", re.sub("['’]", "", (TEXTS[row.id] or "").lower()))
        inner = {u: squash(weight.get(("hidden", "", u), 0) + sum(weight.get(("hidden", w, u), 0) for w in words) / max(len(words), 1))
                 for u in "uv"}
        z = weight["output", "", "positive"] + sum(weight["output", u, "positive"] * inner[u] for u in "uv")
        p = 1 / (1 + math.exp(-z))
        assert row.sentiment_label == ("POSITIVE" if p >= 0.5 else "NEGATIVE")
        assert row.confidence == pytest.approx(max(p, 1 - p))


def test_trained_classifier_on_held_out_reviews(spark, data_root):
    rows = jobs.train_sentiment_classifier(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len({r[:2] for r in rows}) == len(rows) > 500
    assert all(0.5 <= r.confidence <= 1 for r in rows)
    assert sum(r.prediction == r.label for r in rows) >= 0.7 * len(rows)


def test_trained_classifier_rests_on_text_alone(spark, tmp_path):
    seen = spark.createDataFrame([("great app", "POSITIVE"), ("awful app", "NEGATIVE"), (None, "POSITIVE"), ("", "NEGATIVE"), ("x", None)] * 5,
                                 "content string, label string")
    models.train_classifier(seen, str(tmp_path / "model"))
    new = spark.createDataFrame([(1, "great"), (2, "awful"), (3, "great"), (4, ""), (5, None)], "prediction_of int, content string")
    found = {r.prediction_of: (r.prediction, r.confidence) for r in models.classify_with_trained(new, str(tmp_path / "model")).collect()}
    assert found[1] == found[3] and found[4] == found[5] and len(found) == 5
    assert found[1][0] == "POSITIVE" and found[2][0] == "NEGATIVE"


def test_lexicon_model(spark):
    lexicon = spark.createDataFrame([("good", "sentiment", 0.5), ("bad", "sentiment", -1.0), ("very", "intensifier", None)],
                                    "word string, kind string, polarity double")
    labels, confidences = models.lexicon_model_loader(lexicon)()(["Good!", "very bad", "", "good bad"])
    assert labels == ["POSITIVE", "NEGATIVE", "POSITIVE", "NEGATIVE"]
    assert confidences == pytest.approx([1 / (1 + math.exp(-2)), 1 / (1 + math.exp(-4)), 0.5, 1 / (1 + math.exp(-1))])
