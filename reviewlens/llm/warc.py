"""WARC archives written and read by Spark, assembled into captures.

Writing builds each record as one string and lets Spark's text writer put the
record separator between them, so archives appear through the usual commit
protocol on any file system that Spark can write. Reading parses the archives
record by record from their binary content. ``assemble_captures`` then joins
the records of one HTTP transaction through their ``WARC-Concurrent-To`` ids.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CRLF = "\r\n"
# Records of about 4 KB; archives of this many rest well below Spark's limit
# of 2 GB for one binary file.
RECORDS_PER_FILE = 60_000

RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, "
                 "captured_at string, refers_to string, payload_digest string, payload_bytes long, "
                 "headers map<string,string>, fields string, payload binary")


def base32_sha1(content: Column) -> Column:
    """The SHA-1 of a binary or string column as bare upper-case base32."""
    digest = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``key``, ``payload_digest`` and ``refers_to`` per page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest key keeps the payload and the others refer to it;
    ``refers_to`` is null for a page that keeps its own. A null payload is
    empty. Only keys and digests are shuffled; a payload that a large part of
    the pages share is aggregated before the shuffle.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    digests = pages.select(F.col(key), base32_sha1(body).alias("payload_digest"),
                           (F.octet_length(body) >= least_bytes).alias("_shared"))
    keepers = (digests.filter("_shared").groupBy("payload_digest")
               .agg(F.max(key).alias("_keeper"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    return (digests.join(keepers, "payload_digest", "left")
            .select(key, "payload_digest", F.when(F.col("_shared") & (F.col("_keeper") != F.col(key)),
                                                  F.col("_keeper")).alias("refers_to")))


def write_warc(pages: DataFrame, path: str, key: str, url: str, payload: str, captured_at: str,
               records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a request, a response or revisit, and a metadata record per page
    as gzip-compressed archives in the new folder ``path``.

    ``key`` must be unique and not null; it forms the record ids
    ``<urn:page:KEY:KIND>``. Null urls leave out the target header. See
    ``mark_revisits`` for which payloads are written once.
    """
    marked = mark_revisits(pages, key, payload).withColumnRenamed(key, "_key")
    page = pages.select(F.col(key).alias("_key"), F.regexp_replace(F.col(url), r"[\r\n]+", "%0A").alias("_url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("_body"))
    rows = page.join(marked, "_key")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("_body").cast("string"), F.lit(CRLF * 2))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), "response", captured_at,
        F.concat(http, F.when(revisit, "").otherwise(F.col("_body"))), "application/http; msgtype=response",
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest", F.lit(CRLF)),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"{CRLF}WARC-Refers-To: "), _record_id(F.col("refers_to"), "response"), F.lit(CRLF))).otherwise(""))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), _record_id(F.col("_key"), "response"), F.lit(CRLF))
    host = F.coalesce(F.regexp_extract("_url", r"^[a-zA-Z]+://([^/]+)", 1), F.lit(""))
    request = _record(F.lit("request"), "request", captured_at,
                      F.concat(F.lit(f"GET / HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2)),
                      "application/http; msgtype=request", concurrent)
    metadata = _record(F.lit("metadata"), "metadata", captured_at,
                       F.concat(F.lit("page: "), F.col("_key").cast("string"), F.lit(CRLF)),
                       "application/warc-fields", concurrent)
    (rows.select(F.explode(F.array(response, request, metadata)).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _record_id(key: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(f":{kind}>"))


def _record(record_type: Column, kind: str, captured_at: str, block: Column, content_type: str,
            *headers: Column) -> Column:
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "_url", F.lit(CRLF)), F.lit(""))
    return F.concat(F.lit(f"WARC/1.1{CRLF}WARC-Type: "), record_type, F.lit(f"{CRLF}WARC-Record-ID: "),
                    _record_id(F.col("_key"), kind), F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}"), target, *headers,
                    F.lit(f"Content-Type: {content_type}{CRLF}Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit(CRLF * 2), block)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``, plain or gzip.

    ``payload_bytes`` and ``payload_digest`` are measured on the payload of
    records that carry one; a revisit has those of its headers. ``fields``
    holds the text of a metadata record. ``payload`` is null without
    ``with_payload``, which spares later steps its bytes. A record that ends
    before its stated length is left out, as is anything between records.
    """
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
            ("target_uri", pa.string()), ("captured_at", pa.string()), ("refers_to", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
            ("headers", pa.map_(pa.string(), pa.string())), ("fields", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for headers, block in records(content.as_py()):
                    rows.append(_row(headers, block, with_payload))
                    held += len(block) if with_payload else 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def records(content: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """The (headers, block) of each record of one archive's bytes."""
    raw = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    try:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = []
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers.append((name.strip().lower(), value.strip()))
            length = next((int(v) for k, v in headers if k == "content-length" and v.isdigit()), 0)
            block = file.read(length)
            if len(block) == length:
                yield headers, block
    except (EOFError, zlib.error):
        return  # the archive breaks off here


def _row(headers: list[tuple[str, str]], block: bytes, with_payload: bool) -> dict:
    first = dict(reversed(headers))
    kind, digest = first.get("warc-type"), first.get("warc-payload-digest", "").removeprefix("sha1:") or None
    payload, size, fields = None, None, None
    if kind in ("response", "revisit", "request") and "application/http" in first.get("content-type", ""):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            lengths = [line[15:].strip() for line in head.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            payload, size = None, int(lengths[0]) if lengths and lengths[0].isdigit() else None
    elif kind == "metadata":
        fields = block.decode("utf-8", "replace")
    elif kind != "revisit":
        payload, size = block, len(block)
    if payload is not None and kind != "request":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": first.get("warc-record-id"), "record_type": kind,
            "concurrent_to": [v for k, v in headers if k == "warc-concurrent-to"],
            "target_uri": first.get("warc-target-uri"), "captured_at": first.get("warc-date"),
            "refers_to": first.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "headers": list(first.items()), "fields": fields, "payload": payload if with_payload else None}


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response`` (the response,
    revisit or resource record), ``request`` and ``metadata`` (an array).

    Records belong together when one names the other in its concurrent-to
    header, in either direction, or when both are linked to a third. The
    first request by record id is kept where a capture has several; requests
    and metadata without a response give no capture. Rows without a record id
    are left out.
    """
    whole = F.struct(*records.columns)
    main = F.col("record_type").isin("response", "revisit", "resource")
    known = records.filter(F.col("record_id").isNotNull())
    responses = known.filter(main).select(F.col("record_id").alias("capture_id"), whole.alias("_record"))
    names = (known.filter(main)
             .select(F.explode(F.array_append(F.coalesce("concurrent_to", F.array()), F.col("record_id"))).alias("_name"),
                     F.col("record_id").alias("capture_id")))
    sides = known.filter(~F.coalesce(main, F.lit(False))).withColumn("_record", whole)
    named = sides.select("record_id", "_record", F.explode(
        F.array_append(F.coalesce("concurrent_to", F.array()), F.col("record_id"))).alias("_name"))
    linked = named.join(names, "_name", "left")
    direct = linked.filter("capture_id is not null").select("capture_id", "record_id", "_record")
    through = (linked.filter("capture_id is null and _name <> record_id").drop("capture_id")
               .join(direct.select(F.col("record_id").alias("_name"), "capture_id"), "_name")
               .select("capture_id", "record_id", "_record"))
    members = direct.unionByName(through).unionByName(responses.select("capture_id", F.col("capture_id").alias("record_id"), "_record"))
    once = Window.partitionBy("capture_id", "record_id").orderBy("record_id")
    kind = F.col("_record.record_type")
    return (members.withColumn("_n", F.row_number().over(once)).filter("_n = 1")
            .groupBy("capture_id")
            .agg(F.first(F.when(F.col("record_id") == F.col("capture_id"), F.col("_record")), True).alias("response"),
                 F.min_by(F.when(kind == "request", F.col("_record")),
                          F.when(kind == "request", F.col("record_id"))).alias("request"),
                 F.collect_list(F.when(kind == "metadata", F.col("_record"))).alias("metadata")))
