"""Readers for raw review records, exported review files and scored files."""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schemas import EXPORT_HEADERS, RAW_REVIEW, SCORED_REVIEW

# CSV options that keep commas, doubled quotes, line breaks, backslashes and
# surrounding spaces of review text intact. Null is written as an unquoted
# empty field and empty text as "".
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Reading back: only an unquoted empty field is null (the null marker is a
# character that cannot occur in text), so "" stays empty text.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "mode": "FAILFAST"}

# Files whose header lines are fetched at a time.
HEADER_THREADS = 16

REQUIRED_FOR_SENTIMENT = ("review_text", "rating")
REQUIRED_FOR_THEMES = ("review_text",)


def read_raw_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed raw review records with the declared schema (never inferred)."""
    return spark.read.schema(RAW_REVIEW).format(fmt).load(path)


def _snake(name: str) -> str:
    return EXPORT_HEADERS.get(name, name)


def _first_line(spark: SparkSession, uri: str) -> str | None:
    """The first line of a text file, compressed or not; None for an empty one.
    Only the start of the file is read, from any file system that Spark reads."""
    java, hadoop, conf = spark._jvm.java, spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(java.net.URI(uri))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        plain = codec.createInputStream(stream) if codec else stream
        return java.io.BufferedReader(java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()


def _csv_headers(spark: SparkSession, path: str, glob: str | None) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder and its subfolders by the column names of their
    header line."""
    reader = spark.read.option("recursiveFileLookup", "true")
    files = (reader.option("pathGlobFilter", glob) if glob else reader).text(path).inputFiles()
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        for file, line in zip(files, pool.map(lambda file: _first_line(spark, file), files)):
            if line is not None:
                names = tuple(next(csv.reader([line.removeprefix("\ufeff")]), []))
                # A found path is a name, not a pattern.
                found.setdefault(names, []).append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)))
    return found


def read_reviews_csv(spark: SparkSession, path: str, required=REQUIRED_FOR_SENTIMENT,
                     glob: str | None = "*.csv", schema: T.StructType | None = None) -> DataFrame:
    """Header CSV review files: display headers become snake_case names, every
    value stays text unless ``schema`` types it, and ``file_name`` is the file
    each row came from.

    Every file is read by its own header, and the files are stacked by column
    name: a column that a file lacks is null in its rows. Fails when no file
    exists or any file lacks a required column."""
    try:
        headers = _csv_headers(spark, path, glob)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        headers = {}
    if not headers:
        raise FileNotFoundError(f"no review files at {path}")
    types = {f.name: f.dataType for f in (schema.fields if schema else [])}
    parts = []
    for header, files in sorted(headers.items()):
        missing = [c for c in required if c not in map(_snake, header)]
        if missing:
            raise ValueError(f"{sorted(files)[0]} lacks required columns: {missing}")
        fields = [T.StructField(h, types.get(_snake(h), T.StringType())) for h in header]
        df = spark.read.options(**CSV_READ_OPTIONS).schema(T.StructType(fields)).csv(files)
        parts.append(df.select(*[F.col(f"`{h}`").alias(_snake(h)) for h in header],
                               F.col("_metadata.file_name").alias("file_name")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_scored_dir(spark: SparkSession, path: str, suffix: str = "_cleaned.csv") -> DataFrame:
    """Every scored review file (name ending in ``suffix``) of a folder as one
    table with typed columns; other files are ignored. Fails when none exists."""
    return read_reviews_csv(spark, path, required=(), glob=f"*{suffix}", schema=SCORED_REVIEW)
