"""Streaming jobs: exactly-once results across stops and restarts, late
records counted. Records are made up for the test."""

import datetime as dt
import os
import tempfile

from reviewlens.schemas import RAW_REVIEW
from reviewlens.streaming import jobs as sj


def _raw(spark, rows):
    full = [(rid, None, text, score, 0, None, at, None, None, None, app, app_id, seq)
            for rid, text, score, at, app, app_id, seq in rows]
    return spark.createDataFrame(full, RAW_REVIEW)


def _dirs():
    work = tempfile.mkdtemp(prefix="stream-")
    return [os.path.join(work, n) for n in ("source", "out", "checkpoint", "first", "checkpoint2")]


def test_ingest_keeps_first_record_across_restarts(spark):
    source, out, ckpt, _, _ = _dirs()
    t = dt.datetime(2025, 5, 1, 10)
    catalog = spark.createDataFrame([("Bank A", "a", "et", "en")], "app_name string, app_id string, country string, lang string")
    first = _raw(spark, [("r1", " first ", 5.0, t, "x", "a", 1), ("r1", "copy in batch", 2.0, t, "x", "a", 2),
                         ("r2", "other", None, t, "x", "a", 3), ("r9", "not catalogued", 1.0, t, "z", "z", 4)])
    first.write.mode("append").parquet(source)
    sj.start_ingest(spark, source, catalog, out, ckpt)
    # Later records: a re-fetch of r1 and a review from months before.
    late = _raw(spark, [("r1", "refetch", 1.0, t, "x", "a", 5),
                        ("r3", "late", 4.0, dt.datetime(2024, 1, 1), "x", "a", 6)])
    late.write.mode("append").parquet(source)
    sj.start_ingest(spark, source, catalog, out, ckpt)
    sj.start_ingest(spark, source, catalog, out, ckpt)
    got = sorted((r.review_id, r.review_text, r.rating, r.bank) for r in sj.ingested_reviews(spark, out).collect())
    assert got == [("r1", "first", 5, "Bank A"), ("r2", "other", 0, "Bank A"), ("r3", "late", 4, "Bank A")]


def test_a_batch_without_new_reviews_writes_none_and_reads_no_earlier_output(spark):
    source, out, ckpt, _, _ = _dirs()
    t = dt.datetime(2025, 5, 1, 10)
    record = ("r1", "once", 5.0, t, "A", "a", 1)
    _raw(spark, [record, (None, "no id", 4.0, t, "A", "a", 2)]).write.mode("append").parquet(source)
    sj.start_first_records(spark, source, out, ckpt)
    # The next runs write elsewhere, so what came before is known from the state alone.
    _raw(spark, [record, (None, "no id either", 3.0, t, "A", "a", 3), ("r2", "new", 2.0, t, "A", "a", 4)]) \
        .write.mode("append").parquet(source)
    sj.start_first_records(spark, source, out + "_second", ckpt)
    assert [r.reviewId for r in spark.read.schema(RAW_REVIEW).parquet(out + "_second").collect()] == ["r2"]
    _raw(spark, [record]).write.mode("append").parquet(source)
    sj.start_first_records(spark, source, out + "_third", ckpt)
    assert spark.read.schema(RAW_REVIEW).parquet(out + "_third").count() == 0


def test_counts_and_daily_counts_survive_restart(spark):
    source, out, ckpt, first_dir, ckpt2 = _dirs()
    t = dt.datetime(2025, 5, 1, 10)
    batch1 = _raw(spark, [("r1", "a", 5.0, t, "A", "a", 1), ("r1", "a", 5.0, t, "A", "a", 1),
                          ("r2", "b", 4.0, t, "B", "b", 2)])
    batch2 = _raw(spark, [("r1", "again", 3.0, t + dt.timedelta(days=3), "A", "a", 3),
                          ("r3", "old", 2.0, dt.datetime(2024, 2, 2), "A", "a", 4)])
    counts_out = out + "_counts"
    for batch in (batch1, batch2):
        batch.write.mode("append").parquet(source)
        sj.start_review_counts(spark, source, counts_out, ckpt)
        sj.start_first_records(spark, source, first_dir, ckpt2, daily_dir=out, columns=("at",))
    counts = {r.app_name: r.reviews for r in spark.read.parquet(counts_out).collect()}
    assert counts == {"A": 4, "B": 1, None: 5}
    daily = {(r.app_id, str(r.review_day)): r.reviews for r in sj.daily_counts(spark, out).collect()}
    assert daily == {("a", "2025-05-01"): 1, ("b", "2025-05-01"): 1, ("a", "2024-02-02"): 1}
    assert spark.read.parquet(first_dir).columns == ["app_id", "reviewId", "ingest_seq", "at", "batch_id"]


def test_lexicon_scoring_runs_on_a_stream(spark):
    from reviewlens.operators import sentiment as se
    source, out, ckpt, _, _ = _dirs()
    t = dt.datetime(2025, 5, 1, 10)
    _raw(spark, [("r1", "very good", 5.0, t, "A", "a", 1), ("r2", "not good", 1.0, t, "A", "a", 2)]) \
        .write.mode("append").parquet(source)
    lexicon = spark.createDataFrame([("good", 0.5, None, "sentiment"), ("very", None, 1.3, "intensifier"),
                                     ("not", None, None, "negation")],
                                    "word string, polarity double, intensity double, kind string")
    scored = se.score_reviews(sj.read_stream(spark, source), lexicon, text="content")
    q = (scored.select("reviewId", "sentiment_score").writeStream.format("parquet")
               .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {r.reviewId: round(r.sentiment_score, 6) for r in spark.read.parquet(out).collect()}
    assert got == {"r1": 0.825, "r2": -0.625}


def test_current_ratings_follow_edits_in_any_order(spark):
    source, out, ckpt, _, _ = _dirs()
    t = dt.datetime(2025, 5, 1, 10)
    arrivals = [
        [("r1", "a", 5.0, t, "A", "a", 10), ("r1", "a", 5.0, t, "A", "a", 10), ("r2", "b", 1.0, t, "A", "a", 2), (None, "no id", 1.0, t, "A", "a", 3)],
        [("r1", "older", 1.0, t, "A", "a", 1), ("r2", "edit", 3.0, t, "A", "a", 7), ("r2", "between", 4.0, t, "A", "a", 5), ("r3", "b", 1.0, t, "B", "b", 4)],
        [("r3", "rating withdrawn", None, t, "B", "b", 8), ("r4", "c", 1.0, t, "A", "a", 9)],
        [("r3", "rated again", 2.0, t, "B", "b", 11)]]
    expected = [{"a": (2, 3.0, 0.5)}, {"a": (2, 4.0, 0.0), "b": (1, 1.0, 1.0)}, {"a": (3, 3.0, 1 / 3)},
                {"a": (3, 3.0, 1 / 3), "b": (1, 2.0, 0.0)}]
    for rows, figures in zip(arrivals, expected):
        _raw(spark, rows).write.mode("append").parquet(source)
        for _ in range(2):  # a run without new files changes nothing
            sj.start_current_ratings(spark, source, out, ckpt)
        assert {r.app_id: tuple(r)[1:] for r in sj.current_ratings(spark, out).collect()} == figures


def test_current_ratings_call_no_python_per_review(spark, capsys):
    source, out, ckpt, _, _ = _dirs()
    _raw(spark, [("r1", "a", 5.0, dt.datetime(2025, 5, 1), "A", "a", 1)]).write.parquet(source)
    sj.start_current_ratings(spark, source, out, ckpt).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan
