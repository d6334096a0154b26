"""Structured Streaming jobs over review records landing as files.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and started again (or run with ``availableNow`` as a series of
incremental batch runs) without losing or repeating a record:

* first-record collection: a streaming aggregation keeps the lowest-``ingest_seq``
  record per (app, review id) in a RocksDB state store, together with the times of
  the first and last micro-batch that brought one. A review is new while the two
  are equal, so a batch costs as much as the reviews it brings, however many came
  before. New reviews go into the output's partition for that batch id; a replayed
  batch overwrites its own partition, so every review lands exactly once. Records
  of any lateness are accepted because nothing is evicted. Daily counts are kept
  the same way, as per-batch increments;
* current ratings: per-review state holds the numbers and ratings of its records.
  A batch writes how it changed each app's totals, so an edit takes its
  review's earlier rating back, whatever order records arrive in;
* running counts and summaries: streaming aggregations in complete mode,
  whose whole result is rewritten to the output folder by ``foreachBatch``,
  which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning as cl
from reviewlens.operators import summary as sm
from reviewlens.schemas import RAW_REVIEW, SCORED_FILE_REVIEW

EXPORT_COLUMNS = ["bank", "rating", "review_date", "review_text", "review_id", "source"]


def read_stream(spark: SparkSession, source_dir: str, schema=RAW_REVIEW,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir``, with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def export_rows(first: DataFrame) -> DataFrame:
    """Cleaned export rows of first records (row-local steps only)."""
    cleaned = cl.strip_text(cl.normalize_dates(cl.fill_missing(first)))
    return cl.prepare_export(cleaned).select(*EXPORT_COLUMNS)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


BATCH = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_with_large_state(writer, spark: SparkSession, available_now: bool):
    """Run with state on disk; a query keeps the settings that it starts with."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _run(writer, available_now)
    finally:
        spark.conf.set(STATE_STORE, before)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``, replacing it if present."""
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _first_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """Streaming state per key: its first record and whether all its records so
    far came in one micro-batch. ``current_timestamp`` is fixed for a batch, also
    when it is replayed."""
    others = [c for c in records.columns if c not in ("ingest_seq", *keys)]
    state = records.withColumn("_batch", F.current_timestamp()).groupBy(*keys).agg(
        F.min(F.struct("ingest_seq", *others)).alias("_first"),
        (F.min("_batch") == F.max("_batch")).alias("_new"))
    return state.select("_new", *(F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in records.columns))


def start_first_records(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        catalog: DataFrame | None = None, daily_dir: str | None = None,
                        columns: tuple[str, ...] | None = None,
                        keys=("app_id", "reviewId"), available_now: bool = True):
    """Stream first records per (app, review id) into ``out_dir``.

    With a ``catalog`` only catalogued apps are kept and named from it. With
    a ``daily_dir`` each batch also writes its new reviews per app and review
    day there, so :func:`daily_counts` can sum them. State and output hold the
    record's ``columns`` beside its keys and ``ingest_seq``, by default all.
    """
    keys = list(keys)
    records = read_stream(spark, source_dir)
    if catalog is not None:
        cat = catalog.select("app_id", F.col("app_name").alias("_catalog_name")).dropDuplicates(["app_id"])
        records = (records.drop("app_name").join(cat, "app_id")
                          .withColumnRenamed("_catalog_name", "app_name")
                          .select(*RAW_REVIEW.fieldNames()))
    if columns is not None:
        records = records.select(*keys, "ingest_seq", *columns)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("_new").drop("_new").persist()
        _write_batch_partition(new, out_dir, batch_id)
        if daily_dir is not None:
            daily = (new.groupBy("app_id", F.to_date("at").alias("review_day"))
                        .agg(F.count(F.lit(1)).alias("reviews")))
            _write_batch_partition(daily, daily_dir, batch_id)
        new.unpersist()

    writer = (_first_records(records, keys).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(process))
    return _run_with_large_state(writer, spark, available_now)


def start_ingest(spark: SparkSession, source_dir: str, catalog: DataFrame, out_dir: str,
                 checkpoint: str, available_now: bool = True):
    """Continuous collection: catalogued apps only, first record per review,
    written exactly once; read the export rows with :func:`ingested_reviews`."""
    return start_first_records(spark, source_dir, out_dir, checkpoint, catalog=catalog,
                               columns=("app_name", "score", "at", "content"), available_now=available_now)


def ingested_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Export rows of the first records collected so far."""
    return export_rows(spark.read.schema(RAW_REVIEW).parquet(out_dir))


def daily_counts(spark: SparkSession, daily_dir: str) -> DataFrame:
    """Distinct reviews per app and review day collected so far."""
    return (spark.read.schema("app_id string, review_day date, reviews long").parquet(daily_dir).groupBy("app_id", "review_day")
                 .agg(F.sum("reviews").cast("long").alias("reviews")))


def _overwrite_each_batch(out_dir: str, finish=None):
    def write(batch: DataFrame, _batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(out_dir)
    return write


def start_review_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Running records per app; each batch rewrites the counts plus a total row."""
    counts = read_stream(spark, source_dir).groupBy("app_name").agg(F.count(F.lit(1)).alias("reviews"))

    def with_total(batch: DataFrame) -> DataFrame:
        total = batch.agg(F.lit(None).cast("string").alias("app_name"),
                          F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"))
        return batch.unionByName(total)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                    .foreachBatch(_overwrite_each_batch(out_dir, with_total)))
    return _run(writer, available_now)


def start_sentiment_summary(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            available_now: bool = True):
    """Running sentiment summary per bank and rating over scored reviews."""
    scored = read_stream(spark, source_dir, schema=SCORED_FILE_REVIEW)
    summary = sm.sentiment_summary(scored)
    writer = (summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                     .foreachBatch(_overwrite_each_batch(out_dir)))
    return _run(writer, available_now)


RATING_CHANGES = "app_id string, reviews long, total double, one_star long"


def _rating_changes(records: DataFrame) -> DataFrame:
    """What this batch's records change in their apps' totals, a row per review.

    The state of a review holds the number, rating and batch of each of its
    records, so its newest rating before this batch is known as well as the one now."""
    batch = F.current_timestamp()  # fixed for a batch, also when it is replayed
    seen = (records.select("app_id", "reviewId", F.struct("ingest_seq", F.when(~F.isnan("score"), F.col("score")).alias("score"),
                                                          batch.alias("batch")).alias("_record"))
            .groupBy("app_id", "reviewId").agg(F.collect_set("_record").alias("_seen")))
    rated = seen.select("app_id", F.array_max("_seen")["score"].alias("now"),
                        F.array_max(F.filter("_seen", lambda r: r["batch"] != batch))["score"].alias("before"))

    def change(figure) -> Column:
        return F.coalesce(figure(F.col("now")), F.lit(0)) - F.coalesce(figure(F.col("before")), F.lit(0))

    return rated.select("app_id", change(lambda s: s.isNotNull().cast("long")).alias("reviews"), change(lambda s: s).alias("total"),
                        change(lambda s: (s == 1).cast("long")).alias("one_star"))


def start_current_ratings(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Follow each review's newest rating; read the apps' figures with
    :func:`current_ratings`. Each batch writes its changes per app into its own
    partition, which a replay replaces. Records without a review id are left out."""
    changes = _rating_changes(read_stream(spark, source_dir).filter("reviewId IS NOT NULL"))

    def process(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("app_id").agg(*[F.sum(c).alias(c) for c in ("reviews", "total", "one_star")])
        _write_batch_partition(totals, out_dir, batch_id)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    return _run_with_large_state(writer, spark, available_now)


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rated reviews, mean score and share of one-star ratings per app, as of now."""
    totals = (spark.read.schema(RATING_CHANGES).parquet(out_dir).groupBy("app_id")
              .agg(*[F.sum(c).alias(c) for c in ("reviews", "total", "one_star")]).filter("reviews > 0"))
    return totals.select("app_id", "reviews", (F.col("total") / F.col("reviews")).alias("mean_score"),
                         (F.col("one_star") / F.col("reviews")).alias("one_star_share"))
