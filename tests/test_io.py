"""Round trips of the readers and writers in fresh folders. The review
texts are made up for the test."""

import datetime as dt
import gzip
import os
import tempfile

import pytest

from reviewlens.plans import pipelines as pl
from reviewlens.sources import readers as rd
from reviewlens.sources import writers as wr

ROWS = [
    ("Bank, A", "5", "2025-01-01", 'He said "hi", then left', "r1", "Google Play Store"),
    ("Bank, A", " 3", "2025-01-02", "line one\nline two", "r2", None),
    ("Bank B", "", None, "ends with a backslash \\", "r3", "google_play"),
    ("Bank B", None, "2025-01-03", "N/A", "r4", "Google Play Store"),
    ("Bank B", "x", "2025-01-04", "", "r5", "Google Play Store"),
]
SCHEMA = "bank string, rating string, review_date string, review_text string, review_id string, source string"


def test_csv_round_trip_keeps_text_exactly(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=tempfile.gettempdir())
    path = os.path.join(folder, "table")
    df = spark.createDataFrame(ROWS, SCHEMA)
    wr.write_table(df, path, fmt="csv")
    back = spark.read.options(**rd.CSV_READ_OPTIONS).schema(SCHEMA).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_export_reader_maps_headers_and_checks_columns(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    wr.write_reviews_by_app(df, folder)
    got = rd.read_reviews_csv(spark, folder)
    assert set(got.columns) >= {"bank", "rating", "review_text", "file_name"}
    assert got.count() == len(ROWS)
    with pytest.raises(FileNotFoundError):
        rd.read_reviews_csv(spark, os.path.join(folder, "missing"))
    only_bank = tempfile.mkdtemp(prefix="exports-")
    spark.createDataFrame([("B",)], "bank string").write.mode("overwrite").options(**rd.CSV_OPTIONS) \
        .csv(os.path.join(only_bank, "t"))
    with pytest.raises(ValueError):
        rd.read_reviews_csv(spark, os.path.join(only_bank, "t"))


def test_per_app_folders(spark):
    folder = tempfile.mkdtemp(prefix="apps-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    counts = {r.folder: (r.bank, r.reviews) for r in wr.write_reviews_by_app(df, folder).collect()}
    assert counts == {"Bank__A": ("Bank, A", 2), "Bank_B": ("Bank B", 3)}
    assert sorted(os.listdir(folder)) == ["Bank_B", "Bank__A"]
    back = rd.read_reviews_csv(spark, wr.app_folder(folder, "Bank_B"), required=("review_text",))
    assert sorted(r.review_id for r in back.collect()) == ["r3", "r4", "r5"]
    empty = tempfile.mkdtemp(prefix="apps-")
    wr.write_reviews_by_app(spark.createDataFrame([], SCHEMA), os.path.join(empty, "out"))
    assert not os.path.exists(os.path.join(empty, "out")) or not os.listdir(os.path.join(empty, "out"))


def test_scored_dir_requires_files(spark):
    folder = tempfile.mkdtemp(prefix="scored-")
    with open(os.path.join(folder, "notes.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,2\n")
    with pytest.raises(FileNotFoundError):
        rd.read_scored_dir(spark, folder)


def test_merge_is_idempotent(spark):
    t = dt.datetime(2025, 1, 1)
    raw = spark.createDataFrame(
        [("r1", "first", 5.0, t, "A", "a", 1), ("r2", "second", 4.0, t, "A", "a", 2),
         ("r1", "refetch", 1.0, t, "A", "a", 3), ("r3", "third", 3.0, t, "A", "a", 4)],
        "reviewId string, content string, score double, at timestamp_ntz, app_name string, app_id string, "
        "ingest_seq long")
    catalog = spark.createDataFrame([("A", "a")], "app_name string, app_id string")
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "reviews")
    pl.collect_reviews(raw.filter("ingest_seq <= 2"), catalog, cap=None).write.parquet(path)
    batch = raw.filter("ingest_seq > 2")
    once = sorted(map(tuple, pl.merge_reviews(path, batch, catalog).collect()))
    twice = sorted(map(tuple, pl.merge_reviews(path, batch, catalog).collect()))
    assert once == twice
    assert {(r[4], r[3]) for r in once} == {("r1", "first"), ("r2", "second"), ("r3", "third")}


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    """Columns in another order keep their names, absent ones become null, and
    any file without a required column is an error."""
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a_reviews.csv").write_text('Bank/App Name,Rating,Review Text,Source\nA,5,"one, two",web\n')
    (folder / "b_reviews.csv").write_text("Review Text,Rating,Bank/App Name\nthree,4,B\n")
    rows = {r.file_name: r for r in rd.read_reviews_csv(spark, str(folder)).collect()}
    a, b = rows["a_reviews.csv"], rows["b_reviews.csv"]
    assert (a.bank, a.rating, a.review_text, a.source) == ("A", "5", "one, two", "web")
    assert (b.bank, b.rating, b.review_text, b.source) == ("B", "4", "three", None)
    (folder / "c_reviews.csv").write_text("Bank/App Name,Rating,Date,Source\nC,3,2025-01-01,web\n")
    with pytest.raises(ValueError):
        rd.read_reviews_csv(spark, str(folder))


def test_file_names_are_no_patterns(spark, tmp_path):
    for name in ("a{1}[x]_cleaned.csv", "b*?_cleaned.csv", "c\\d_cleaned.csv", "e%20f_cleaned.csv"):
        (tmp_path / name).write_text(f"bank,rating\n{name[0]},5\n")
    found = rd.read_scored_dir(spark, str(tmp_path)).select("bank", "rating").collect()
    assert sorted(map(tuple, found)) == [("a", 5), ("b", 5), ("c", 5), ("e", 5)]


def test_headers_of_compressed_empty_and_marked_files(spark, tmp_path):
    (tmp_path / "a_cleaned.csv").write_bytes("\ufeffbank,rating\r\na,5\r\n".encode())
    (tmp_path / "b_cleaned.csv").write_text("")
    (tmp_path / "c_cleaned.csv.gz").write_bytes(gzip.compress(b'"rating","bank"\n4,c\n'))
    found = rd.read_reviews_csv(spark, str(tmp_path), required=("bank",), glob="*_cleaned.csv*").select("bank", "rating").collect()
    assert sorted(map(tuple, found)) == [("a", "5"), ("c", "4")]
