"""End-to-end jobs: collection, sentiment, themes, insights and warehouse loads.

Each job is one Spark plan per output. Intermediate results that several
outputs read (scored reviews, cleaned documents) are written once to the
shared folder and read back, which also cuts lineage so a lost executor
recomputes from the written table rather than from the raw input.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as cl
from reviewlens.operators import insights as ins
from reviewlens.operators import sentiment as se
from reviewlens.operators import summary as sm
from reviewlens.operators import terms as tm
from reviewlens.operators import themes as th
from reviewlens.operators import warehouse as wh
from reviewlens.sources import writers as wr
from reviewlens.session import materialize
from reviewlens.sources.readers import REQUIRED_FOR_SENTIMENT

EXPORT_COLUMNS = ["bank", "rating", "review_date", "review_text", "review_id", "source"]


def collect_reviews(raw: DataFrame, catalog: DataFrame, cap: int | None = 400) -> DataFrame:
    """Export rows of catalogued apps: newest ``cap`` records per app (or all
    with ``cap=None``), first record per review, cleaned and shaped."""
    tagged = cl.tag_apps(raw, catalog)
    if cap is not None:
        tagged = cl.latest_reviews(tagged, cap).drop("rank")
    return cl.prepare_export(cl.clean_reviews(tagged)).select(*EXPORT_COLUMNS)


def ingest(raw: DataFrame, catalog: DataFrame, out_dir: str, cap: int | None = 400) -> DataFrame:
    """Collection step: export rows per catalogued app, written as one CSV
    folder per app (nothing for an app without rows). Returns the rows."""
    export = collect_reviews(raw, catalog, cap)
    spark = raw.sparkSession
    staged = os.path.join(out_dir, "_rows")
    export.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    wr.write_reviews_by_app(rows, os.path.join(out_dir, "apps"))
    return rows


def consolidate_exports(exports: DataFrame, out_path: str) -> DataFrame:
    """Write the newest version of each review of many overlapping export files
    as one table at ``out_path``, and return it."""
    cl.newest_versions(cl.bank_of_file_group(exports)).write.mode("errorifexists").parquet(out_path)
    return exports.sparkSession.read.parquet(out_path)


def check_columns(df: DataFrame, required=REQUIRED_FOR_SENTIMENT) -> None:
    """Fail when a required review column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"reviews lack required columns: {missing}")


def analyze_sentiment(exports: DataFrame, lexicon: DataFrame, out_path: str) -> DataFrame:
    """Sentiment step: check columns, fill the bank from the file name, coerce
    ratings, score every review once, write the scored rows, and summarise
    from the written scores by bank and rating."""
    check_columns(exports)
    reviews = cl.coerce_rating(cl.bank_from_filename(exports)) if "file_name" in exports.columns \
        else cl.coerce_rating(exports)
    scored = se.score_reviews(reviews, lexicon)
    scored.write.mode("errorifexists").parquet(out_path)
    written = exports.sparkSession.read.parquet(out_path)
    return sm.sentiment_summary(written)


@dataclass
class ThemeResult:
    keywords: DataFrame
    theme_terms: DataFrame
    themed: DataFrame


def analyze_themes(exports: DataFrame, stop_words: DataFrame, lemmas: DataFrame, out_path: str,
                   k: int = 5, keyword_features: int = 100, theme_features: int = 500,
                   seed: int = 42) -> ThemeResult:
    """Theme step: clean and lemmatise, drop blank documents, rank TF-IDF
    keywords, cluster into ``k`` themes, and list each theme's top terms.
    The cleaned documents are written once and feed both branches."""
    check_columns(exports, ("review_text",))
    spark = exports.sparkSession
    docs = exports.withColumn("doc_id", F.monotonically_increasing_id())
    docs = docs.withColumn("text", F.coalesce("review_text", F.lit("")))
    cleaned = tm.with_terms(tm.drop_empty_text(tm.clean_text(docs, stop_words, lemmas, text="text")))
    cleaned.drop("text").write.mode("errorifexists").parquet(os.path.join(out_path, "documents"))
    corpus = spark.read.parquet(os.path.join(out_path, "documents"))
    vocab = tm.vocabulary(corpus, keyword_features)
    keywords = tm.top_keywords(tm.tfidf_weights(corpus, vocab, ["doc_id"]), 10)
    model, feats = th.fit_themes(corpus, k=k, max_features=theme_features, seed=seed)
    themed = th.assign_themes(model, feats).drop("tokens", "terms")
    themed.write.mode("errorifexists").parquet(os.path.join(out_path, "themed_reviews"))
    return ThemeResult(keywords, th.theme_terms(spark, model, 10),
                       spark.read.parquet(os.path.join(out_path, "themed_reviews")))


def insights_report(scored: DataFrame, lexicon: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Insight step: write drivers and pain points, chart figures, word
    weights, recommendations and bias checks as tables under ``out_dir``,
    and return the findings (fired advice, best bank, flagged biases)."""
    spark = scored.sparkSession

    def save(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    top = save(ins.drivers_and_pain_points(scored, lexicon, 10), "drivers_and_pain_points")
    save(sm.sentiment_box_stats(scored), "sentiment_box_stats")
    save(sm.rating_distribution(scored), "rating_distribution")
    save(sm.sentiment_trend(scored), "sentiment_trend")
    save(ins.word_weights(top), "word_weights")
    recs = save(ins.recommendations(top, rules, sm.best_bank(scored)), "recommendations")
    flags = save(sm.bias_flags(scored), "bias_flags")
    advice = recs.select(
        F.lit("recommendation").alias("kind"),
        F.coalesce(F.col("rule_id").cast("string"), F.lit("best_bank")).alias("item"),
        F.col("bank"))
    biases = flags.filter("flagged").select(F.lit("bias").alias("kind"), F.col("check").alias("item"),
                                            F.lit(None).cast("string").alias("bank"))
    return advice.unionByName(biases)


def merge_reviews(existing_path: str, batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert a batch of raw records into a cleaned review table in place:
    append only the (bank, review_id) keys the table lacks, each from the
    batch's lowest-ingest_seq record. Kept rows are never rewritten, and
    merging the same batch again appends nothing."""
    spark = batch.sparkSession
    existing = spark.read.parquet(existing_path)
    fresh = collect_reviews(batch, catalog, cap=None)
    keys = existing.select("bank", "review_id")
    new = fresh.join(keys, fresh["bank"].eqNullSafe(keys["bank"])
                     & fresh["review_id"].eqNullSafe(keys["review_id"]), "left_anti")
    # Materialise before appending: the anti-join reads the table being appended to.
    materialize(new, "merge").write.mode("append").parquet(existing_path)
    return spark.read.parquet(existing_path)


def _overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert, replacing only the partitions present in ``df``."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def load_warehouse(scored: DataFrame, target: str, load_time: dt.datetime,
                   initial_banks: DataFrame | None = None,
                   load_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load step: create the warehouse tables when absent, get or create
    banks (written before the reviews), then add every row of each
    acceptable file. A file with any row breaking a not-null or length rule
    loads nothing and is reported in ``_rejected/<load_id>`` beside the
    tables. Returns (rows added, rejected files).

    Reviews land in the table's partition for ``load_id``, replaced as a
    whole. Without a ``load_id`` every run is a new load and only appends.
    With a fixed ``load_id`` the load is rerun-safe: running it again, or
    again after a stop at any point, leaves exactly one copy of the load,
    and bank rows are only ever added for names still missing.
    """
    spark = scored.sparkSession
    load_id = load_id or f"{load_time:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    db = wr.create_warehouse(spark, target)
    banks_table, reviews_table = f"{db}.banks", f"{db}.reviews"
    current = spark.table(banks_table)
    if initial_banks is not None:
        # Only what is missing, so a stop while these rows were written is made good.
        missing = materialize(initial_banks.select(*current.columns).join(current.select("id"), "id", "left_anti"), "banks")
        missing.select(*current.columns).write.insertInto(banks_table)
        current = spark.table(banks_table)
    named = scored.filter(F.length("bank") <= wh.BANK_LIMITS["name"])
    upserted = wh.upsert_banks(current, named, load_time)
    upserted.join(current.select("id"), "id", "left_anti").write.insertInto(banks_table)
    banks = spark.table(banks_table)

    accepted, rejected = wh.split_load_units(scored)
    report = os.path.join(target, "_rejected", load_id)
    rejected.write.mode("overwrite").parquet(report)
    rejected = spark.read.parquet(report)
    others = spark.table(reviews_table).filter(F.col("load_id") != load_id)
    base = others.select(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    facts = wh.to_review_facts(accepted, banks, load_time, id_base=base)
    staged = os.path.join(target, "_staged", load_id)
    facts.write.mode("overwrite").parquet(staged)
    added = spark.read.parquet(staged)
    _overwrite_partitions(added.withColumn("load_id", F.lit(load_id)), reviews_table)
    return added, rejected


def warehouse_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The warehouse review table, fixed columns only."""
    db = wr.warehouse_database(spark, target)
    return spark.table(f"{db}.reviews").select(*[c for c, _, _ in wr.WAREHOUSE_REVIEWS])


def warehouse_banks(spark: SparkSession, target: str) -> DataFrame:
    """The warehouse bank table."""
    return spark.table(f"{wr.warehouse_database(spark, target)}.banks")


def write_warehouse(banks: DataFrame, facts: DataFrame, target: str) -> DataFrame:
    """Create the tables when absent and append rows that meet the not-null
    and length rules (others are refused); returns the reviews table."""
    spark = banks.sparkSession
    db = wr.create_warehouse(spark, target)
    ok_banks = banks.filter(F.col("id").isNotNull() & F.col("name").isNotNull()
                            & (F.length("name") <= wh.BANK_LIMITS["name"])
                            & (F.coalesce(F.length("country"), F.lit(0)) <= wh.BANK_LIMITS["country"])
                            & (F.coalesce(F.length("website"), F.lit(0)) <= wh.BANK_LIMITS["website"]))
    ok_banks.select(*[c for c, _, _ in wr.WAREHOUSE_BANKS]).write.insertInto(f"{db}.banks")
    ok_facts = facts.filter(F.col("id").isNotNull() & F.col("bank_id").isNotNull()
                            & F.col("review_text").isNotNull()
                            & (F.coalesce(F.length("sentiment_label"), F.lit(0))
                               <= wh.REVIEW_LIMITS["sentiment_label"])
                            & (F.coalesce(F.length("source"), F.lit(0)) <= wh.REVIEW_LIMITS["source"]))
    load_id = f"write-{uuid.uuid4().hex[:12]}"
    (ok_facts.select(*[c for c, _, _ in wr.WAREHOUSE_REVIEWS], F.lit(load_id).alias("load_id"))
             .write.insertInto(f"{db}.reviews"))
    return warehouse_reviews(spark, target)


def merge_duplicate_banks(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the banks of a stored warehouse that spell the same name differently.

    ``source`` holds the Parquet tables ``banks`` and ``reviews``; both are
    written anew to ``target``, the banks without the merged rows and the
    reviews with the ids of the banks that stay. ``source`` stays as it is, so a
    run that was stopped is repeated with a new ``target``, and merging the
    result again changes nothing. Returns one row per remaining bank:
    ``bank_id``, ``name``, ``merged_rows`` and ``reviews``.
    """
    banks, reviews = (spark.read.parquet(os.path.join(source, name)) for name in ("banks", "reviews"))
    ids = materialize(wh.merged_bank_ids(banks), "bank-ids")
    moved = reviews.join(ids.withColumnRenamed("id", "bank_id"), "bank_id", "left")
    new_id = F.coalesce("kept_id", "bank_id").alias("bank_id")
    moved.select(*[new_id if c == "bank_id" else F.col(c) for c in reviews.columns]).write.parquet(os.path.join(target, "reviews"))
    gone = ids.filter("id <> kept_id")
    banks.join(gone, "id", "left_anti").select(*banks.columns).write.parquet(os.path.join(target, "banks"))

    merged = gone.groupBy(F.col("kept_id").alias("id")).agg(F.count(F.lit(1)).alias("merged_rows"))
    counts = (spark.read.parquet(os.path.join(target, "reviews")).groupBy(F.col("bank_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    return (spark.read.parquet(os.path.join(target, "banks")).join(merged, "id", "left").join(counts, "id", "left")
            .select(F.col("id").alias("bank_id"), "name", F.coalesce("merged_rows", F.lit(0)).alias("merged_rows"),
                    F.coalesce("reviews", F.lit(0)).alias("reviews")))
