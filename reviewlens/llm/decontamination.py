"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds, for chosen terms, each document's positions. A phrase is
looked up through its rarest terms: their position lists, each moved back by
the term's offset in the phrase, must have a start in common. Starts that pass
are compared with the document's words. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import new_work_dir

# A word is a run of digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms of a phrase whose position lists are intersected.
RAREST_TERMS = 2


def word_array(text: Column) -> Column:
    """The lower-cased (A-Z) words of a text; none for null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps
    know its true size and a lost executor costs no recomputation."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def phrase_windows(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """``phrase`` (array of words) and ``items`` (ids as strings) for every
    distinct run of ``width`` words; a shorter item is one phrase, one without
    words none. Rows with a null id are left out."""
    words = items.filter(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("_item"), word_array(F.col(text)).alias("_w"))
    last = F.greatest(F.size("_w") - width, F.lit(0))
    runs = words.filter(F.size("_w") > 0).select("_item", F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("_w", i + 1, width))).alias("phrase"))
    return runs.groupBy("phrase").agg(F.collect_set("_item").alias("items"))


def occurrences(docs: DataFrame, key: str, text: str, terms: DataFrame) -> DataFrame:
    """``_key``, ``position`` and ``term`` wherever a word of ``terms`` occurs."""
    # Explode before joining: Spark then streams words past the terms, and
    # broadcasts these if their stored size allows it.
    words = docs.select(F.col(key).alias("_key"), F.posexplode(word_array(F.col(text))).alias("position", "term"))
    return words.join(terms, "term")


def positional_index(docs: DataFrame, key: str, text: str, terms: DataFrame) -> DataFrame:
    """Postings: ``term``, ``_key`` and the sorted ``positions`` (from 0)."""
    return (occurrences(docs, key, text, terms).groupBy("term", "_key")
            .agg(F.sort_array(F.collect_list("position")).alias("positions")))


def rarest_terms(phrases: DataFrame, frequency: DataFrame) -> DataFrame:
    """The RAREST_TERMS rarest ``term`` of each phrase with their ``offset`` and
    ``_rank``. Phrases with a term that the corpus lacks are left out.

    ``phrases`` has ``phrase_id`` and ``phrase``, ``frequency`` has ``term``
    and ``n``."""
    order = Window.partitionBy("phrase_id").orderBy("n", "offset")
    return (phrases.select("phrase_id", F.size("phrase").alias("_size"), F.posexplode("phrase").alias("offset", "term"))
            .join(frequency, "term").withColumn("_known", F.count("*").over(Window.partitionBy("phrase_id")))
            .filter("_known = _size").withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") <= RAREST_TERMS).select("phrase_id", "term", "offset", "_rank", "_size"))


def phrase_candidates(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """``_key``, ``start`` and ``phrase_id`` where the rarest terms of a phrase
    stand at their distance from each other."""
    starts = (index.join(rarest.filter("_rank = 1"), "term")
              .select("phrase_id", "_key", "_size", F.explode("positions").alias("_at"), "offset")
              .select("phrase_id", "_key", "_size", (F.col("_at") - F.col("offset")).alias("start")).filter("start >= 0"))
    second = rarest.filter("_rank = 2").select("phrase_id", "term", "offset")
    single = starts.filter("_size = 1").select("_key", "start", "phrase_id")
    both = (starts.filter("_size > 1").join(second, "phrase_id").groupBy("term", "_key")
            .agg(F.collect_list(F.struct("start", "phrase_id", "offset")).alias("_asked")).join(index, ["term", "_key"])
            .select("_key", "positions", F.explode("_asked").alias("_a"))
            .filter(F.array_contains("positions", F.col("_a.start") + F.col("_a.offset")))
            .select("_key", "_a.start", "_a.phrase_id"))
    return single.unionByName(both)


def exact_matches(docs: DataFrame, key: str, text: str, phrases: DataFrame) -> DataFrame:
    """``_key``, ``n_words`` and ``matches`` for every document: an array of
    ``start``, ``size`` and ``items`` for each place where a phrase of
    ``phrase_windows`` stands word for word. No match gives an empty array."""
    phrases = stored(phrases.withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    vocabulary = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "terms")
    frequency = stored(occurrences(docs, key, text, vocabulary).groupBy("term").agg(F.count("*").alias("n")), "frequencies")
    rarest = stored(rarest_terms(phrases, frequency), "rarest-terms")
    index = stored(positional_index(docs, key, text, stored(rarest.select("term").distinct(), "index-terms")), "postings")
    found = (phrase_candidates(index, rarest).join(phrases, "phrase_id")
             .groupBy("_key").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("_found")))
    words = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
             .join(stored(found, "candidates"), "_key", "left")
             .select("_key", word_array(F.col("_text")).alias("_words"), "_found"))
    same = F.filter(F.coalesce("_found", F.array()), lambda m: F.slice("_words", m["start"] + 1, F.size(m["phrase"])) == m["phrase"])
    return words.select("_key", F.size("_words").cast("long").alias("n_words"), F.transform(same, lambda m: F.struct(
        m["start"].alias("start"), F.size(m["phrase"]).alias("size"), m["items"].alias("items"))).alias("matches"))


def proximity_matches(docs: DataFrame, key: str, text: str, phrases: DataFrame, within: int) -> DataFrame:
    """``_key``, ``phrase_id`` and ``start`` (the first place) where all terms of
    a phrase stand within ``within`` consecutive words, in any order.

    ``phrases`` has ``phrase_id`` and ``phrase`` (an array of words)."""
    terms = phrases.select("phrase_id", F.size(F.array_distinct("phrase")).alias("_terms"),
                           F.explode(F.array_distinct("phrase")).alias("term"))
    index = positional_index(docs, key, text, stored(terms.select("term").distinct(), "terms"))
    # A document takes part only if it has every term of the phrase.
    lists = index.join(terms, "term")
    whole = lists.groupBy("phrase_id", "_key", "_terms").count().filter("count = _terms").drop("count", "_terms")
    places = lists.join(whole, ["phrase_id", "_key"]).select(
        "phrase_id", "_key", "_terms", "term", F.explode("positions").alias("start"))
    ahead = Window.partitionBy("phrase_id", "_key").orderBy("start").rangeBetween(0, within - 1)
    return (places.withColumn("_near", F.size(F.collect_set("term").over(ahead))).filter("_near = _terms")
            .groupBy("phrase_id", "_key").agg(F.min("start").alias("start")))


def contamination(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str,
                  width: int = 10) -> DataFrame:
    """How much of each document stands in a benchmark.

    Returns ``_key``, ``n_words``, ``n_hit`` (words inside any run of ``width``
    words that an item has too, or inside a whole shorter item), ``items`` (the
    ids of those items as sorted strings) and ``matches``. A null text has no
    words."""
    found = exact_matches(docs, key, text, phrase_windows(benchmark, item, item_text, width))
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["size"] - 1)))
    return found.select("_key", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"])))).alias("items"), "matches")
