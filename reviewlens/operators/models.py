"""Sentiment classifiers: a stored network, a lexicon model, and one trained here.

``classify_with_model`` takes a zero-argument loader, calls it once per task on
the executor, and feeds the classifier it returns with batches of texts; a
classifier returns ``(labels, confidences)``. ``network_loader`` and
``lexicon_model_loader`` make such loaders. Any other pretrained network (for
example an ONNX export) plugs in the same way. Everything the executors run is
defined inside the loader, so Spark ships it to the Python workers by value and
they need not import this package.

``train_classifier`` fits a model to labelled texts on the cluster, for users
who have no pretrained one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.session import collect_bounded

MAX_WEIGHTS = 5_000_000  # a network above this size doesn't belong in every task
TOKENS = "_tokens"


def network_loader(weights: DataFrame, activation: str = "tanh"):
    """A loader for a network with one hidden layer over the words of a text.

    ``weights`` has one row per weight: ``layer`` (``hidden``, from words to
    units, or ``output``, from units to the one output), ``input``, ``output``
    and ``weight``. An empty ``input`` names a bias, and pairs that are not
    listed weigh 0. The input of a word is its share of the text's words,
    which are lower-cased and lose their apostrophes. ``activation`` of the
    hidden units is ``tanh`` or ``relu``; a logistic output of 0.5 or more is
    POSITIVE. A text without known words gets what the biases say.
    """
    if activation not in ("tanh", "relu"):
        raise ValueError(f"unknown activation {activation!r}")
    rows = collect_bounded(weights.select("layer", "input", "output", "weight"), MAX_WEIGHTS, "the network")
    hidden = [r for r in rows if r["layer"] == "hidden"]
    units = {u: i for i, u in enumerate(sorted({r["output"] for r in hidden}))}
    words = {w: i for i, w in enumerate(sorted({r["input"] for r in hidden if r["input"]}))}
    cells = [(words.get(r["input"], len(words)), units[r["output"]], r["weight"]) for r in hidden]
    last = {r["input"]: r["weight"] for r in rows if r["layer"] == "output"}
    out = [last.get(u, 0.0) for u in units]
    bias = last.get("", 0.0)

    def load():
        import re

        import numpy as np

        token = re.compile(r"[^\W_]+")
        first = np.zeros((len(words) + 1, len(units)))  # the last row holds the biases
        for word, unit, weight in cells:
            first[word, unit] = weight

        def classify(texts: list) -> tuple[list, list]:
            found = [token.findall(text.lower().replace("'", "").replace("’", "")) for text in texts]
            known = [(row, words[word]) for row, tokens in enumerate(found) for word in tokens if word in words]
            sums = np.zeros((len(texts), len(units)))
            if known:
                at, word = np.array(known).T
                np.add.at(sums, at, first[word])
            sums /= np.maximum([[len(tokens)] for tokens in found], 1)
            sums += first[-1]
            inner = np.tanh(sums) if activation == "tanh" else np.maximum(sums, 0)
            positive = 1 / (1 + np.exp(-(inner @ np.array(out) + bias)))
            labels = np.where(positive >= 0.5, "POSITIVE", "NEGATIVE")
            return labels.tolist(), np.maximum(positive, 1 - positive).tolist()
        return classify
    return load


def lexicon_model_loader(lexicon: DataFrame, bias: float = 0.0, scale: float = 4.0):
    """A loader for a logistic bag-of-words classifier whose weights are the
    lexicon's sentiment polarities, read once.

    The classifier squashes the mean weight of a text's known words to a
    probability and says POSITIVE when it is at least 0.5.
    """
    rows = (lexicon.filter((F.col("kind") == "sentiment") & F.col("polarity").isNotNull())
            .select("word", "polarity").collect())
    weights = {r["word"]: float(r["polarity"]) for r in rows}

    def load():
        import math
        import re

        token = re.compile(r"[^\W_]+")

        def classify(texts: list) -> tuple[list, list]:
            labels, confidences = [], []
            for text in texts:
                words = token.findall(text.lower().replace("'", "").replace("’", ""))
                hits = [weights[w] for w in words if w in weights]
                z = bias + scale * (sum(hits) / len(hits) if hits else 0.0)
                p = 1.0 / (1.0 + math.exp(-z))
                positive = p >= 0.5
                labels.append("POSITIVE" if positive else "NEGATIVE")
                confidences.append(p if positive else 1.0 - p)
            return labels, confidences
        return classify
    return load


def train_classifier(labelled: DataFrame, path: str, text="content", label="label",
                     features: int = 1 << 16, regularization: float = 0.003) -> None:
    """Fit a classifier to texts labelled POSITIVE or NEGATIVE and save it at ``path``.

    A logistic regression over the words and word pairs of a text, hashed to
    ``features`` numbers, so its size doesn't grow with the texts. Other
    labels and null ones are left out. Training passes over the data several
    times; only word numbers are cached for it.
    """
    known = labelled.filter(F.col(label).isin("POSITIVE", "NEGATIVE"))
    rows = known.select(tx.ngram_terms(tx.lexicon_tokens(text)).alias(TOKENS), (F.col(label) == "POSITIVE").cast("double").alias("_target"))
    hashed = HashingTF(numFeatures=features, binary=True, inputCol=TOKENS, outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="_target", regParam=regularization, maxIter=60,
                                    rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction")
    Pipeline(stages=[hashed, regression]).fit(rows).save(path)


def classify_with_trained(texts: DataFrame, path: str, text="content") -> DataFrame:
    """Add ``prediction`` (POSITIVE or NEGATIVE) and ``confidence`` (0.5 to 1)
    from the classifier saved at ``path``. Null text counts as empty."""
    scored = PipelineModel.load(path).transform(texts.withColumn(TOKENS, tx.ngram_terms(tx.lexicon_tokens(text))))
    positive = vector_to_array("_probability")[1]
    return scored.select(*texts.columns, F.when(positive >= 0.5, "POSITIVE").otherwise("NEGATIVE").alias("prediction"),
                         F.greatest(positive, 1 - positive).alias("confidence"))
