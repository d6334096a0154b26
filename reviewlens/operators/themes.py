"""Theme discovery: TF-IDF feature vectors and k-means clustering with MLlib."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.terms import tfidf_features, vocabulary
from reviewlens.session import collect_bounded

# Themes whose centres are compared with each new document.
MAX_THEMES = 10_000


@dataclass
class ThemeModel:
    """A fitted theme model: its vocabulary, k-means model and the mapping
    from k-means cluster index to theme number (themes numbered by size)."""
    vocabulary: list
    kmeans: KMeansModel | None
    theme_of_cluster: dict


def fit_themes(docs: DataFrame, k: int = 5, max_features: int = 500, seed: int = 42,
               max_iter: int = 300, terms="terms") -> tuple[ThemeModel, DataFrame]:
    """Fit Euclidean k-means on TF-IDF vectors of the ``max_features`` most
    frequent terms. Returns the model and the documents with features.

    With fewer documents than ``k`` clustering fails softly: the model has no
    k-means part and every document gets a null theme.
    """
    vocab_rows = collect_bounded(vocabulary(docs, max_features, terms=terms).orderBy("rank"),
                                 max_features, "vocabulary")
    vocab_terms = [r["term"] for r in vocab_rows]
    if not vocab_terms:
        return ThemeModel([], None, {}), docs.withColumn("features", F.lit(None))
    feats = tfidf_features(docs, vocab_terms, terms)
    vectors = feats.select("features").persist(StorageLevel.MEMORY_AND_DISK)  # read in every iteration
    try:
        if vectors.count() < k:
            return ThemeModel(vocab_terms, None, {}), feats
        km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                    predictionCol="_cluster").fit(vectors)
    finally:
        vectors.unpersist()
    sizes = km.summary.clusterSizes
    order = sorted(range(len(sizes)), key=lambda c: (-sizes[c], c))
    return ThemeModel(vocab_terms, km, {c: t for t, c in enumerate(order)}), feats


def assign_themes(model: ThemeModel, feats: DataFrame, out="theme") -> DataFrame:
    """Each document's zero-based theme (themes numbered by size), or null."""
    if model.kmeans is None:
        return feats.withColumn(out, F.lit(None).cast("int")).drop("features")
    mapping = F.create_map(*[x for c, t in model.theme_of_cluster.items() for x in (F.lit(c), F.lit(t))])
    return (model.kmeans.transform(feats)
                 .withColumn(out, F.try_element_at(mapping, F.col("_cluster")).cast("int"))
                 .drop("_cluster", "features"))


def theme_terms(spark: SparkSession, model: ThemeModel, n: int = 10) -> DataFrame:
    """The ``n`` heaviest centroid terms of each theme (ties by term)."""
    rows = []
    if model.kmeans is not None:
        for cluster, center in enumerate(model.kmeans.clusterCenters()):
            theme = model.theme_of_cluster[cluster]
            ranked = sorted(zip(model.vocabulary, center.tolist()), key=lambda tw: (-tw[1], tw[0]))
            rows += [(theme, rank + 1, term, float(w)) for rank, (term, w) in enumerate(ranked[:n])]
    return spark.createDataFrame(rows, "theme int, rank int, term string, weight double")


def nearest_themes(docs: DataFrame, themes: DataFrame, max_features: int = 500, key="review_id", terms="terms") -> DataFrame:
    """The nearest existing theme of each document that has none yet.

    ``themes`` holds the ``theme`` of each document of earlier runs by ``key``.
    Vocabulary, document frequencies and theme centres come from those
    documents alone, so new ones don't move a theme or each other. Returns the
    new documents with ``theme`` (ties: the lower number) and ``distance``, both
    null when no earlier document is left. ``docs`` is read more than once, so
    pass a stored table.
    """
    placed = docs.join(themes.select(key, "theme"), key, "left")
    old, new = placed.filter("theme IS NOT NULL"), placed.filter("theme IS NULL").drop("theme")
    listed = [r["term"] for r in collect_bounded(vocabulary(old, max_features, terms=terms).orderBy("rank"), max_features, "vocabulary")]
    if not listed:
        return new.withColumns({"theme": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    means = (tfidf_features(old, listed, terms).groupBy("theme").agg(Summarizer.mean(F.col("features")).alias("centre"))
             .orderBy("theme"))
    rows = collect_bounded(means, MAX_THEMES, "themes")
    numbers, centres = np.array([r["theme"] for r in rows]), np.array([r["centre"].toArray() for r in rows])

    @F.pandas_udf("theme int, distance double")
    def nearest(weights: pd.Series) -> pd.DataFrame:
        vectors = np.array(weights.tolist()).reshape(-1, centres.shape[1])
        distances = np.stack([np.sqrt(((vectors - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)
        best = distances.round(12).argmin(axis=1)
        return pd.DataFrame({"theme": numbers[best], "distance": distances[np.arange(len(best)), best]})

    return (tfidf_features(new, listed, terms, corpus=old).withColumn("_nearest", nearest(vector_to_array("features")))
            .select(*new.columns, "_nearest.*"))
