"""Content words, lemmas, n-gram terms, vocabularies and TF-IDF weights.

Documents are rows with a token array. Tokenizing, stop-word removal and
lemma lookup are narrow (row-local) steps. The corpus statistics shuffle only
what they must: term counts and document frequencies, partially aggregated.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.functions.lookup import word_list, word_map
from reviewlens.session import materialize


def content_tokens(df: DataFrame, stop_words: DataFrame, text="content", out="tokens",
                   by_join: bool = False) -> DataFrame:
    """Normalised text split at white space, without stop words (exact match)
    and without tokens of at most 2 characters; order and repeats kept.

    The stop list runs in MLlib's StopWordsRemover (a hash set in the plan).
    For a list too large to send with the plan, ask for ``by_join``: it is
    anti-joined to the exploded tokens, which are then put back in order per
    document.
    """
    raw = "_raw_tokens"
    with_raw = df.withColumn(raw, tx.split_ws(tx.normalize_text(text)))
    if not by_join:
        remover = StopWordsRemover(inputCol=raw, outputCol=out, caseSensitive=True,
                                   stopWords=word_list(stop_words))
        kept = remover.transform(with_raw)
    else:
        kept = _drop_stop_words_by_join(with_raw.withColumnRenamed(raw, out), stop_words, out)
    return kept.withColumn(out, tx.keep_long_tokens(F.col(out))).drop(raw)


def _drop_stop_words_by_join(df: DataFrame, stop_words: DataFrame, tokens: str) -> DataFrame:
    rid = "_stop_row"
    keyed = materialize(df.withColumn(rid, F.monotonically_increasing_id()), "tokens")
    stops = stop_words.select(F.col("word").alias("_tok")).filter(F.col("_tok").isNotNull()).distinct()
    kept = (keyed.select(rid, F.posexplode(tokens).alias("_pos", "_tok"))
                 .join(stops, "_tok", "left_anti")
                 .groupBy(rid)
                 .agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_pairs")))
    return (keyed.join(kept, rid, "left")
                 .withColumn(tokens, F.coalesce(F.transform("_pairs", lambda p: p["_tok"]),
                                                F.array().cast("array<string>")))
                 .drop(rid, "_pairs"))


def lemmatize(df: DataFrame, lemmas: DataFrame, tokens="tokens", out_text="cleaned_text",
              by_join: bool = False) -> DataFrame:
    """Replace each token by its lemma where the lemma table lists it, and
    join the tokens by single spaces.

    The lemma table is embedded in the plan as a literal map (row-local),
    behind a hash-set test for the words that it lists. For a table too large
    to send with the plan, ask for ``by_join``: tokens are exploded with their
    positions, joined to the table, and put back in order per document.
    """
    if not by_join:
        lemma, listed = word_map(lemmas, "word", "lemma", "string"), word_list(lemmas)
        lemmatized = F.transform(F.col(tokens), lambda t: F.when(
            t.isin(listed), F.coalesce(F.try_element_at(lemma, t), t)).otherwise(t))
        out = df.withColumn(tokens, lemmatized)
    else:
        out = _lemmatize_by_join(df, lemmas, tokens)
    return out.withColumn(out_text, F.array_join(F.col(tokens), " "))


def _lemmatize_by_join(df: DataFrame, lemmas: DataFrame, tokens: str) -> DataFrame:
    rid = "_lemma_row"
    keyed = materialize(df.withColumn(rid, F.monotonically_increasing_id()), "tokens")
    table = lemmas.select(F.col("word").alias("_tok"), F.col("lemma").alias("_lemma")).dropDuplicates(["_tok"])
    exploded = keyed.select(rid, F.posexplode(tokens).alias("_pos", "_tok"))
    replaced = (exploded.join(table, "_tok", "left")
                        .select(rid, "_pos", F.coalesce("_lemma", "_tok").alias("_tok"))
                        .groupBy(rid)
                        .agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_pairs")))
    return (keyed.join(replaced, rid, "left")
                 .withColumn(tokens, F.coalesce(F.transform("_pairs", lambda p: p["_tok"]),
                                                F.array().cast("array<string>")))
                 .drop(rid, "_pairs"))


def clean_text(df: DataFrame, stop_words: DataFrame, lemmas: DataFrame, text="content") -> DataFrame:
    """Content tokens, lemmatised, with the joined ``cleaned_text``."""
    return lemmatize(content_tokens(df, stop_words, text), lemmas)


def drop_empty_text(df: DataFrame, cleaned="cleaned_text") -> DataFrame:
    """Drop documents whose cleaned text is blank; fail when none remain.

    The documents are written to the shared folder first: the vocabulary,
    TF-IDF and clustering steps read the corpus again, and the filter would
    otherwise be pushed down and repeat the whole tokenizer."""
    kept = materialize(df, "corpus").filter(F.col(cleaned) != "")
    if kept.isEmpty():
        raise ValueError("no document has any text left after cleaning")
    return kept


def with_terms(df: DataFrame, tokens="tokens", out="terms") -> DataFrame:
    """Unigram and bigram terms of each document."""
    return df.withColumn(out, tx.ngram_terms(F.col(tokens)))


def ngram_counts(docs: DataFrame, keys, terms="terms") -> DataFrame:
    """One row per (document, term) with its count in the document."""
    keys = list(keys)
    # A plain explode first tests its array for being empty, which works the terms out again.
    return (docs.select(*keys, F.posexplode_outer(terms).alias("_at", "term")).filter("_at IS NOT NULL")
                .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(docs: DataFrame, max_features: int = 100, by=(), terms="terms") -> DataFrame:
    """The ``max_features`` most frequent terms per corpus (ties by term), ranked."""
    by = list(by)
    occ = (docs.select(*by, F.explode(terms).alias("term"))
               .groupBy(*by, "term").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy(*by).orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (occ.withColumn("rank", F.row_number().over(w))
               .filter(F.col("rank") <= max_features)
               .select(*by, "rank", "term", "occurrences"))


def tfidf_features(docs: DataFrame, vocab_terms: list, terms="terms", out="features",
                   corpus: DataFrame | None = None) -> DataFrame:
    """Sparse L2-normalised TF-IDF vectors over a fixed vocabulary. Document
    frequencies come from ``corpus``, by default from ``docs`` themselves.

    Counting (CountVectorizer), document frequencies (one tree aggregation in
    IDF) and scaling run in MLlib on sparse vectors; the idf is
    ln((1 + N) / (1 + df)) + 1, MLlib's smoothed idf plus one.
    """
    counts = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol=terms, outputCol="_counts")
    counted = counts.transform(docs)
    idf_model = IDF(inputCol="_counts", outputCol="_unused").fit(counted if corpus is None else counts.transform(corpus))
    scale = Vectors.dense([v + 1.0 for v in idf_model.idf.toArray()])
    weighted = ElementwiseProduct(scalingVec=scale, inputCol="_counts", outputCol="_raw").transform(counted)
    return (Normalizer(p=2.0, inputCol="_raw", outputCol=out).transform(weighted)
            .drop("_counts", "_raw"))


def tfidf_weights(docs: DataFrame, vocab: DataFrame, keys, by=(), terms="terms") -> DataFrame:
    """L2-normalised TF-IDF weight of each vocabulary term in each document.

    idf(t) = ln((1 + N) / (1 + df(t))) + 1, where N counts every document of
    the corpus, also those without a vocabulary term. A document is one row,
    so its counts, weights and norm are worked out inside that row; only
    document frequencies are shuffled, as partial counts. A single corpus is
    counted into sparse vectors over its vocabulary, corpora within ``by``
    against the vocabulary of each. ``docs`` is read more than once, so pass a
    stored table.
    """
    keys, by = list(keys), list(by)
    if not by:
        listed = [r["term"] for r in vocab.select("term").collect()]
        if not listed:
            return docs.select(*keys, F.lit("").alias("term"), F.lit(0.0).alias("weight")).limit(0)
        weights = vector_to_array("_features")
        return (tfidf_features(docs.select(*keys, terms), listed, terms, "_features")
                .select(*keys, F.posexplode(weights).alias("_at", "weight")).filter("weight > 0")
                .select(*keys, F.array(*map(F.lit, listed))[F.col("_at")].alias("term"), "weight"))

    def per_corpus(rows: DataFrame, small: DataFrame, column: str) -> DataFrame:
        """Add a corpus's one value to each of its documents."""
        return rows.join(small, by) if by else rows.withColumn(column, small.scalar())

    listed = vocab.groupBy(*by).agg(F.collect_list("term").alias("_vocab"))
    found = F.array_intersect(F.col(terms), F.col("_vocab"))
    counts = F.transform(found, lambda t: F.struct(
        t.alias("term"), F.size(F.filter(F.col(terms), lambda x: x == t)).alias("n")))
    counted = per_corpus(docs.select(*by, *keys, terms), listed, "_vocab").select(*by, *keys, counts.alias("_tf"))

    n_docs = docs.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    frequency = counted.select(*by, F.explode("_tf.term").alias("term")).groupBy(*by, "term").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1
    table = (per_corpus(frequency, n_docs, "_n").groupBy(*by)
             .agg(F.map_from_entries(F.collect_list(F.struct("term", idf))).alias("_idf")))
    raw = F.transform("_tf", lambda t: F.struct(t["term"].alias("term"), (t["n"] * F.col("_idf")[t["term"]]).alias("w")))
    weighed = per_corpus(counted, table, "_idf").select(*by, *keys, raw.alias("_raw"))
    norm = F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda total, t: total + t["w"] * t["w"]))
    return (weighed.select(*by, *keys, norm.alias("_norm"), F.explode("_raw").alias("_t"))
            .select(*by, *keys, "_t.term", (F.col("_t.w") / F.col("_norm")).alias("weight")))


def top_keywords(weights: DataFrame, n: int = 10, by=()) -> DataFrame:
    """Terms with the highest summed weight per corpus (ties by term), ranked."""
    by = list(by)
    scores = weights.groupBy(*by, "term").agg(F.sum("weight").alias("score"))
    # Ranked on the score rounded to 12 places, so sums equal but for the
    # order of additions count as ties and fall back to the term.
    w = Window.partitionBy(*by).orderBy(F.round("score", 12).desc(), F.col("term").asc())
    return (scores.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= n)
                  .select(*by, "rank", "term", "score"))
