"""Sentiment scoring: lexicon polarity, the default classifier, signed scores,
and distributed inference with a caller-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.functions.lookup import word_list, word_map
from reviewlens.session import materialize

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"


class Lexicon:
    """A polarity lexicon (``word, kind, polarity, intensity``).

    The lexicon becomes three in-plan lookups (sentiment polarity,
    intensifier factor, negation words), so scoring is row-local. A hash-set
    test passes only sentiment words on to them, so their size hardly
    matters. For a lexicon too large to send with the plan, ask for
    ``by_join``: tokens are exploded with the two tokens before them and
    joined to the lexicon, and the mean value per review is joined back. Both
    ways give the same polarity.
    """

    def __init__(self, table: DataFrame, by_join: bool = False):
        self.table, self.by_join = table, by_join
        if by_join:
            return
        self.words = word_list(table.filter("kind = 'sentiment' and polarity is not null"))
        kind = F.col("kind")
        self.polarity = word_map(table, "word", "polarity", "double",
                                 kind == "sentiment")
        self.intensity = word_map(table, "word", "intensity", "double",
                                  kind == "intensifier")
        self.negation = word_map(table, "word", "kind", "string",
                                 kind == "negation")

    def polarity_of_tokens(self, toks: Column) -> Column:
        """Mean clipped value of the sentiment words of a token array; 0 when none.

        A sentiment word's polarity is scaled by an intensifier just before
        it, and multiplied by -0.5 when a negation comes just before it or
        just before that intensifier. Each token is zipped with the two
        tokens before it, so the per-token lambda reads only its own element.
        """
        windows = _token_windows(toks)

        def value(w):
            pol = F.try_element_at(self.polarity, w["t"])
            boost = F.try_element_at(self.intensity, w["p1"])
            negated = (F.try_element_at(self.negation, w["p1"]).isNotNull()
                       | (boost.isNotNull() & F.try_element_at(self.negation, w["p2"]).isNotNull()))
            v = (pol * F.coalesce(boost, F.lit(1.0))
                 * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0)))
            # greatest/least skip nulls, so clip only the values of sentiment words.
            return F.when(pol.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), v)))

        # Only sentiment words carry a value: keep their windows first, so the
        # intensifier and negation lookups run for those tokens alone.
        hits = F.filter(windows, lambda w: w["t"].isin(self.words))
        values = F.filter(F.transform(hits, value), lambda v: v.isNotNull())
        total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
        # Rounded to 12 places so that exact decimal ties (a mean of exactly 0.2,
        # or 0) compare as ties at the cohort and label thresholds.
        return F.when(F.size(values) > 0, F.round(total / F.size(values), 12)).otherwise(F.lit(0.0))

    def with_polarity(self, df: DataFrame, text: Column | str, out: str = "polarity") -> DataFrame:
        """Add the polarity of ``text``: tokens are computed once into a
        column, then scored."""
        if self.by_join:
            return self._with_polarity_by_join(df, text, out)
        tok_col = "_lexicon_tokens"
        return (df.withColumn(tok_col, tx.lexicon_tokens(text))
                  .withColumn(out, self.polarity_of_tokens(F.col(tok_col)))
                  .drop(tok_col))

    def _with_polarity_by_join(self, df: DataFrame, text: Column | str, out: str) -> DataFrame:
        """Polarity by joins, for lexicons too large to embed in the plan."""
        rid = "_lexicon_row"
        keyed = materialize(df.withColumn(rid, F.monotonically_increasing_id()), "scoring")
        toks = (keyed.select(rid, F.explode(_token_windows(tx.lexicon_tokens(text))).alias("w"))
                     .select(rid, "w.t", "w.p1", "w.p2"))
        lex, kind = self.table, F.col("kind")
        sentiment = lex.filter(kind == "sentiment").select(F.col("word").alias("t"), "polarity")
        boosts = lex.filter(kind == "intensifier").select(F.col("word").alias("p1"), "intensity")
        neg1 = lex.filter(kind == "negation").select(F.col("word").alias("p1"), F.lit(True).alias("_n1"))
        neg2 = lex.filter(kind == "negation").select(F.col("word").alias("p2"), F.lit(True).alias("_n2"))
        hits = (toks.join(sentiment, "t").join(boosts, "p1", "left")
                    .join(neg1, "p1", "left").join(neg2, "p2", "left"))
        negated = F.coalesce(F.col("_n1"), F.lit(False)) | (
            F.col("intensity").isNotNull() & F.coalesce(F.col("_n2"), F.lit(False)))
        v = (F.col("polarity") * F.coalesce(F.col("intensity"), F.lit(1.0))
             * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0)))
        means = (hits.select(rid, F.when(F.col("polarity").isNotNull(),
                                         F.greatest(F.lit(-1.0), F.least(F.lit(1.0), v))).alias("_v"))
                     .groupBy(rid).agg(F.round(F.avg("_v"), 12).alias(out)))
        return (keyed.join(means, rid, "left")
                     .withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))
                     .drop(rid))


def _token_windows(toks: Column) -> Column:
    """Each token with the token before it and the one before that."""
    n = F.size(toks)
    pad = F.array(F.lit(None).cast("string"))
    prev1 = F.slice(F.concat(pad, toks), 1, n)
    prev2 = F.slice(F.concat(pad, pad, toks), 1, n)
    return F.arrays_zip(toks, prev1, prev2).cast("array<struct<t:string,p1:string,p2:string>>")


def lexicon_polarity(df: DataFrame, lexicon: DataFrame, text="content", out="polarity") -> DataFrame:
    """Add the lexicon polarity in [-1, 1] of each review's text."""
    return Lexicon(lexicon).with_polarity(df, text, out)


def label_of(polarity: Column) -> Column:
    """The default classifier's label: POSITIVE for polarity >= 0 (no neutral class)."""
    return F.when(polarity >= 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))


def confidence_of(polarity: Column) -> Column:
    """The default classifier's confidence, 0.5 to 1."""
    return F.lit(0.5) + F.abs(polarity) / 2


def classify_sentiment(df: DataFrame, lexicon: DataFrame, text="content") -> DataFrame:
    """Default scorer: label and confidence from lexicon polarity."""
    return (Lexicon(lexicon).with_polarity(df, text, "_polarity")
              .withColumn("sentiment_label", label_of(F.col("_polarity")))
              .withColumn("confidence", confidence_of(F.col("_polarity")))
              .drop("_polarity"))


def signed_score(label: Column, confidence: Column) -> Column:
    """+confidence for POSITIVE, -confidence otherwise."""
    return F.when(label == POSITIVE, confidence).otherwise(-confidence)


def signed_sentiment(df: DataFrame, label="sentiment_label", confidence="confidence") -> DataFrame:
    """One signed sentiment score from label and confidence; the label stays."""
    return (df.withColumn("sentiment_score", signed_score(F.col(label), F.col(confidence)))
              .drop(confidence))


def score_reviews(df: DataFrame, lexicon: DataFrame, text="review_text") -> DataFrame:
    """Scored reviews: sentiment_score and sentiment_label from the default scorer."""
    label = label_of(F.col("_polarity"))
    return (Lexicon(lexicon).with_polarity(df, F.coalesce(F.col(text), F.lit("")), "_polarity")
              .withColumn("sentiment_label", label)
              .withColumn("sentiment_score", signed_score(label, confidence_of(F.col("_polarity"))))
              .drop("_polarity"))


def polarity_cohorts(df: DataFrame, polarity="polarity", threshold: float = 0.2) -> DataFrame:
    """positive above +threshold, negative below -threshold, neutral otherwise."""
    p = F.col(polarity)
    return df.withColumn(
        "cohort",
        F.when(p > threshold, F.lit("positive"))
         .when(p < -threshold, F.lit("negative"))
         .otherwise(F.lit("neutral")))


# A text classifier: takes a list of texts, returns (labels, confidences).
Classifier = Callable[[list], tuple]


def classify_with_model(df: DataFrame, load_model: Callable[[], Classifier],
                        text="review_text", batch_size: int = 32) -> DataFrame:
    """Distributed inference with a caller-supplied binary classifier.

    ``load_model`` runs once per task (on the executor), and the model sees
    the whole texts of each Arrow batch in slices of ``batch_size``. Only the
    texts go to Python; all other columns stay as they are. Adds
    ``sentiment_label`` and ``confidence``.
    """
    @F.pandas_udf("sentiment_label string, confidence double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for texts in batches:
            values, labels, scores = texts.fillna("").tolist(), [], []
            for start in range(0, len(values), batch_size):
                found, confidence = model(values[start:start + batch_size])
                labels.extend(found)
                scores.extend(confidence)
            yield pd.DataFrame({"sentiment_label": pd.Series(labels, dtype=object),
                                "confidence": pd.Series(scores, dtype="float64")})

    return (df.withColumn("_classified", classify(F.col(text).cast("string")))
              .select(*df.columns, "_classified.sentiment_label", "_classified.confidence"))
