"""Warehouse loads: table creation, bank upserts, file rejection, reruns.
Bank names and texts are made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from reviewlens.operators import warehouse as wh
from reviewlens.plans import pipelines as pl

LOAD = dt.datetime(2026, 1, 1)
SCORED = ("bank string, rating int, review_date date, review_text string, review_id string, source string, "
          "sentiment_score double, sentiment_label string, file_name string")
BANKS = "id long, name string, country string, website string, created_at timestamp_ntz, updated_at timestamp_ntz"


def _inputs(spark):
    t = dt.datetime(2024, 1, 1)
    banks = spark.createDataFrame([(4, "Old Bank", "ET", None, t, None)], BANKS)
    d = dt.date(2025, 1, 1)
    scored = spark.createDataFrame([
        ("Old Bank", 5, d, "great", "r1", "Google Play Store", 0.9, "POSITIVE", "f1"),
        ("Old Bank", 5, d, "great", "r1", "Google Play Store", 0.9, "POSITIVE", "f1"),
        ("New Bank", 1, d, "slow", "r2", None, -0.8, "NEGATIVE", "f2"),
        ("New Bank", 2, d, None, "r3", None, -0.6, "NEGATIVE", "f3"),
        ("New Bank", 3, d, "fine", "r4", None, 0.6, "POSITIVE", "f3"),
    ], SCORED)
    return banks, scored


def test_load_adds_banks_and_rows_of_accepted_files(spark):
    banks, scored = _inputs(spark)
    target = tempfile.mkdtemp(prefix="wh-")
    added, rejected = pl.load_warehouse(scored, target, LOAD, initial_banks=banks)
    assert added.count() == 3
    assert [r.file_name for r in rejected.collect()] == ["f3"]
    bank_rows = {r.name: r.id for r in pl.warehouse_banks(spark, target).collect()}
    assert bank_rows == {"Old Bank": 4, "New Bank": 5}
    reviews = pl.warehouse_reviews(spark, target)
    assert reviews.count() == 3
    assert reviews.select("id").distinct().count() == 3
    assert reviews.filter(F.col("created_at") == F.lit(LOAD)).count() == 3


def test_plain_loads_append_and_keep_ids_unique(spark):
    banks, scored = _inputs(spark)
    target = tempfile.mkdtemp(prefix="wh-")
    pl.load_warehouse(scored, target, LOAD, initial_banks=banks)
    pl.load_warehouse(scored, target, LOAD, initial_banks=banks)
    reviews = pl.warehouse_reviews(spark, target)
    assert reviews.count() == 6
    assert reviews.select("id").distinct().count() == 6
    assert pl.warehouse_banks(spark, target).count() == 2


def test_rerun_with_fixed_load_id_leaves_one_copy(spark):
    banks, scored = _inputs(spark)
    target = tempfile.mkdtemp(prefix="wh-")
    for _ in range(3):
        pl.load_warehouse(scored, target, LOAD, initial_banks=banks, load_id="L1")
    reviews = pl.warehouse_reviews(spark, target)
    assert reviews.count() == 3
    assert pl.warehouse_banks(spark, target).count() == 2
    # A different load next to it keeps ids unique.
    pl.load_warehouse(scored, target, LOAD, initial_banks=banks, load_id="L2")
    reviews = pl.warehouse_reviews(spark, target)
    assert reviews.count() == 6 and reviews.select("id").distinct().count() == 6


def test_rerun_after_a_stop_between_banks_and_reviews(spark):
    banks, scored = _inputs(spark)
    target = tempfile.mkdtemp(prefix="wh-")
    # The first run stopped after the banks were written: simulate by
    # writing them alone.
    db_banks = wh.upsert_banks(banks, scored, LOAD)
    from reviewlens.sources import writers as wr
    db = wr.create_warehouse(spark, target)
    db_banks.write.insertInto(f"{db}.banks")
    pl.load_warehouse(scored, target, LOAD, initial_banks=banks, load_id="L1")
    assert pl.warehouse_reviews(spark, target).count() == 3
    assert sorted(r.id for r in pl.warehouse_banks(spark, target).collect()) == [4, 5]


def test_write_warehouse_refuses_bad_rows(spark):
    banks, scored = _inputs(spark)
    upserted = wh.upsert_banks(banks, scored, LOAD)
    facts = wh.to_review_facts(scored, upserted, LOAD)
    long_label = facts.limit(1).withColumn("sentiment_label", F.lit("L" * 21)).withColumn("id", F.lit(999))
    target = os.path.join(tempfile.mkdtemp(prefix="wh-"), "w")
    out = pl.write_warehouse(upserted, facts.unionByName(long_label), target)
    assert out.count() == 4
    assert out.filter(F.col("id") == 999).count() == 0


LOAD_SCRIPT = """
import datetime as dt, sys
from pyspark.sql import SparkSession
from reviewlens.plans import pipelines as pl
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1] + "/work")
         .config("spark.sql.warehouse.dir", sys.argv[1] + "/catalog").getOrCreate())
rows = [("Bank A", "fine", 5, 0.9, "POSITIVE", None, "a.csv"), ("B" * 101, "fine", 5, 0.9, "POSITIVE", None, "b.csv")]
scored = spark.createDataFrame(rows, "bank string, review_text string, rating int, sentiment_score double, "
                               "sentiment_label string, source string, file_name string")
pl.load_warehouse(scored, sys.argv[1] + "/warehouse", dt.datetime(2026, 1, 1))
reviews = pl.warehouse_reviews(spark, sys.argv[1] + "/warehouse")
print("FOUND", reviews.count(), reviews.select("id").distinct().count())
"""


def test_loads_from_separate_processes_add_up(tmp_path):
    """A new session sees the rows of earlier ones and continues their ids; a
    file with an over-long bank name is rejected without stopping the load."""
    import subprocess
    import sys

    import reviewlens

    root = os.path.dirname(os.path.dirname(reviewlens.__file__))
    for expected in ("FOUND 1 1", "FOUND 2 2"):
        run = subprocess.run([sys.executable, "-c", LOAD_SCRIPT, str(tmp_path)], capture_output=True, text=True,
                             cwd=root, timeout=300)
        assert expected in run.stdout, run.stderr[-2000:]


def test_duplicate_banks_are_merged_without_losing_reviews(spark, tmp_path):
    names = ["Lake Bank", "LAKE_BANK", "lake bank ", "Lake Bank 2", "--", "..", "ÉTÉ Bank", "été bank"]
    banks = spark.createDataFrame([(10 * i + 3, n, "ET", None, LOAD, None) for i, n in enumerate(names)], BANKS)
    reviews = spark.createDataFrame([(10 * (i % 8) + 3, f"r{i}") for i in range(40)] + [(13, "r0"), (13, None)], "bank_id long, review_id string")
    folders = [str(tmp_path / str(i)) for i in range(3)]
    banks.write.parquet(f"{folders[0]}/banks")
    reviews.write.parquet(f"{folders[0]}/reviews")
    found = {r.name: (r.bank_id, r.merged_rows, r.reviews) for r in pl.merge_duplicate_banks(spark, *folders[:2]).collect()}
    assert found == {"Lake Bank": (3, 2, 17), "Lake Bank 2": (33, 0, 5), "--": (43, 0, 5), "..": (53, 0, 5), "ÉTÉ Bank": (63, 1, 10)}
    moved = spark.read.parquet(f"{folders[1]}/reviews")
    assert sorted(r.review_id or "" for r in moved.collect()) == sorted(r.review_id or "" for r in reviews.collect())
    again = {r.name: (r.bank_id, r.merged_rows, r.reviews) for r in pl.merge_duplicate_banks(spark, *folders[1:]).collect()}
    assert again == {name: (bank_id, 0, n) for name, (bank_id, _, n) in found.items()}
    assert sorted(map(str, spark.read.parquet(f"{folders[2]}/reviews").collect())) == sorted(map(str, moved.collect()))
