"""Cleaning, deduplication and export shaping of review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as tx
from reviewlens.schemas import EXPORT_SOURCE


def dedupe_reviews(df: DataFrame, keys=("app_id", "reviewId"), order="ingest_seq") -> DataFrame:
    """Keep the first record (lowest ``order``) of each review key.

    Null ids compare equal, so each app keeps one null-id record. The ranking
    window is limited to one row per key; Spark applies that limit on the map
    side before the shuffle, so a hot key (many null ids, one huge app) is cut
    down to one row per input partition before it reaches a single task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (df.withColumn("_first", F.row_number().over(w))
              .filter(F.col("_first") == 1)
              .drop("_first"))


def fill_missing(df: DataFrame, text="content", rating="score") -> DataFrame:
    """Null text becomes ''; null rating becomes 0 and ratings are truncated to int."""
    out = df
    if text in df.columns:
        out = out.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    if rating in df.columns:
        out = out.withColumn(rating, F.coalesce(F.col(rating), F.lit(0.0)).cast("int"))
    return out


def normalize_dates(df: DataFrame, column="at", out: str | None = None) -> DataFrame:
    """Cut a timestamp to its calendar day, with no time-zone shift."""
    if column not in df.columns:
        return df
    return df.withColumn(out or column, F.to_date(F.col(column)))


def strip_text(df: DataFrame, column="content") -> DataFrame:
    """Trim leading and trailing Unicode white space; inner runs stay."""
    if column not in df.columns:
        return df
    return df.withColumn(column, tx.strip_ws(column))


def clean_reviews(df: DataFrame) -> DataFrame:
    """Deduplicate per app, fill missing values, cut times to days, trim text."""
    return (df.transform(dedupe_reviews)
              .transform(fill_missing)
              .transform(normalize_dates)
              .transform(strip_text))


_EXPORT_COLUMNS = [
    ("app_name", "bank"),
    ("score", "rating"),
    ("at", "review_date"),
    ("content", "review_text"),
    ("reviewId", "review_id"),
]


def prepare_export(df: DataFrame, source: str = EXPORT_SOURCE) -> DataFrame:
    """Export form: whichever of the five review columns exist, renamed, plus a
    constant source."""
    cols = [F.col(src).alias(dst) for src, dst in _EXPORT_COLUMNS if src in df.columns]
    return df.select(*cols, F.lit(source).alias("source"))


def latest_reviews(df: DataFrame, n: int = 400, by="app_id") -> DataFrame:
    """The ``n`` newest records per app (time descending, then fetch order),
    with their rank. Spark limits each input partition to ``n`` rows per app
    before the shuffle, so a large app costs no more than a small one."""
    w = Window.partitionBy(by).orderBy(F.col("at").desc(), F.col("ingest_seq").asc())
    return (df.withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= n))


def tag_apps(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep records of catalogued apps and take the app name from the catalog."""
    cat = catalog.select("app_id", F.col("app_name").alias("_catalog_name")).dropDuplicates(["app_id"])
    joined = df.join(cat, "app_id", "inner")
    if "app_name" in df.columns:
        joined = joined.drop("app_name")
    return joined.withColumnRenamed("_catalog_name", "app_name")


def combine_reviews(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column missing from one input is null there.

    Where inputs type a column differently, the column becomes text.
    """
    types: dict[str, set] = {}
    for d in dfs:
        for f in d.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {name for name, ts in types.items() if len(ts) > 1}
    aligned = [d.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c)
                          for c in d.columns]) for d in dfs]
    out = aligned[0]
    for d in aligned[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def bank_from_filename(df: DataFrame, bank="bank", file_col="file_name") -> DataFrame:
    """Fill a null bank with the file name's part before '_reviews_' (or before
    a final '_reviews.csv'; else the whole name)."""
    name = F.col(file_col)
    from_name = (F.when(F.instr(name, "_reviews_") > 0, F.substring_index(name, "_reviews_", 1))
                  .when(name.endswith("_reviews.csv"), F.regexp_replace(name, "_reviews\\.csv$", ""))
                  .otherwise(name))
    if bank not in df.columns:
        return df.withColumn(bank, from_name)
    return df.withColumn(bank, F.coalesce(F.col(bank), from_name))


def coerce_rating(df: DataFrame, column="rating") -> DataFrame:
    """Text ratings to integers: decimal numbers truncated, anything else 0."""
    return df.withColumn(column, tx.coerce_rating(column))


def bank_of_file_group(exports: DataFrame, bank="bank", file_col="file_name") -> DataFrame:
    """Fill a null bank with the one that other files of the same name prefix
    mostly hold (ties: the smallest), or else with the prefix itself."""
    named = bank_from_filename(exports, "_name", file_col)
    usual = (named.filter(F.col(bank).isNotNull()).groupBy("_name", bank).agg(F.count(F.lit(1)).alias("_rows"))
             .groupBy("_name").agg(F.min(F.struct(-F.col("_rows"), bank))[bank].alias("_usual")))
    return (named.join(usual, "_name", "left").withColumn(bank, F.coalesce(bank, "_usual", "_name"))
            .select(*exports.columns))


def newest_versions(exports: DataFrame, keys=("bank", "review_id"), file_col="file_name") -> DataFrame:
    """One row per review from overlapping export files, with typed values.

    The row comes whole from the newest file by the time stamp in its name;
    files without one are the oldest. Within a file the latest
    ``review_date`` wins, then the greatest text, rating, source and file name;
    null loses to any value. Dates that can't be read become null.
    """
    day = F.when(F.col("review_date").rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.col("review_date").try_cast("date"))
    newest = [F.regexp_extract(file_col, r"\d{8}_\d{6}", 0), F.col("_day"), *map(F.col, ("review_text", "rating", "source", file_col))]
    order = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in newest])
    first = exports.withColumn("_day", day).withColumn("_place", F.row_number().over(order)).filter("_place = 1")
    return coerce_rating(first.withColumn("review_date", F.col("_day")).select(*exports.columns))
