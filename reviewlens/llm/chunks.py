"""Corpora cut into chunks by key order, and sets of hashes that chunks exchange.

Deciding which passages of a document also occur in one with a smaller key
needs every passage compared with all others. Here each chunk of documents
sends the distinct hashes of its passages to hash buckets, each bucket finds
those that several chunks hold, and tells these chunks. A passage that very
many documents share is sent once per chunk, so it loads no bucket. As chunks
follow the order of the keys, the chunk number alone says which of two comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import text_bytes

# Text that one task holds at a time.
CHUNK_BYTES = 4 << 20
# Places in a chunk's text by which its bounds are chosen.
MARKS = 64
LAST_KEY = np.iinfo(np.int64).max


def in_key_order(docs: DataFrame, key: str, text: str, carry: list[str] | None = None,
                 chunk_bytes: int | None = None) -> tuple[DataFrame, int]:
    """``_chunk``, ``_key`` and ``_text`` per document, and the number of chunks.

    ``key`` is an integer column. Equal keys share a chunk; null keys come
    last. The columns ``carry`` travel along in the struct ``_row``.

    Chunks hold about equally many bytes: their bounds are quantiles of keys
    that count once for every ``chunk_bytes / MARKS`` bytes of text, where a hash
    of the key decides on the rest. So few keys are ranked, and stretches of
    long documents get as many chunks as their text needs."""
    chunk_bytes = chunk_bytes or CHUNK_BYTES
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(LAST_KEY))).alias("_key"), F.col(text).alias("_text"),
                       *([F.struct(*carry).alias("_row")] if carry else []))
    columns = ["_key", "_text", *(["_row"] if carry else [])]
    total = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    n = -(-total // chunk_bytes)
    marks = F.coalesce(F.octet_length("_text"), F.lit(0)) * (MARKS / chunk_bytes) + F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) / (1 << 20)
    marked = rows.select("_key", F.floor(marks).cast("int").alias("_marks")).filter("_marks > 0").select(
        "_key", F.explode(F.array_repeat(F.lit(0), F.col("_marks"))))
    cuts = sorted(set(marked.approxQuantile("_key", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    if not cuts:
        return rows.select(F.lit(0).alias("_chunk"), *columns), 1
    place = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_at", outputCol="_place")
    placed = place.transform(rows.withColumn("_at", F.col("_key").cast("double")))
    return placed.select(F.col("_place").cast("int").alias("_chunk"), *columns), len(cuts) + 1


def ordered(table: pa.Table) -> pa.Table:
    """A chunk's documents in an order that doesn't depend on how they arrived."""
    return table.take(pc.sort_indices(table, sort_keys=[("_key", "ascending"), ("_text", "ascending")]))


def texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, key ranks, bytes and offsets of a chunk's documents, ``ordered``."""
    table = ordered(table.select(["_key", "_text"]))
    data, offsets = text_bytes(table.column("_text"))
    keys = table.column("_key").to_numpy()
    return keys, np.unique(keys, return_inverse=True)[1], data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pack(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as byte planes of their differences, which compress."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the items of each bucket, in their given order."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        yield int(b), order[bounds[b]:bounds[b + 1]]


SENT = "_bucket int, _chunk int, _hashes binary"


def send(chunk: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """Rows of SENT with the distinct hashes of a chunk."""
    hashes = np.unique(hashes)
    parts = [(b, pack(hashes[at])) for b, at in by_bucket(hashes, buckets)]
    return pa.table({"_bucket": pa.array([b for b, _ in parts], pa.int32()),
                     "_chunk": pa.array([chunk] * len(parts), pa.int32()),
                     "_hashes": pa.array([p for _, p in parts], pa.binary())})


def shared_hashes(sent: DataFrame, later_only: bool, sources: bool = False) -> DataFrame:
    """``_chunk``, ``_hashes`` and ``_spread``: of each chunk's hashes, those
    that an earlier chunk has too, or with ``later_only`` false, that any other
    has; and for each the bit length of the number of chunks that have it.
    With ``sources``, ``_source`` has the last chunk before that has it, or -1."""
    def meet(table: pa.Table) -> pa.Table:
        chunks = table.column("_chunk").to_numpy()
        parts = [unpack(p) for p in table.column("_hashes").to_pylist()]
        order = np.argsort(chunks, kind="stable")
        hashes = np.concatenate([parts[i] for i in order])
        origin = np.repeat(chunks[order], [len(parts[i]) for i in order])
        by_hash = np.argsort(hashes, kind="stable")  # the earliest chunk first within a hash
        hashes, origin = hashes[by_hash], origin[by_hash]
        again = np.concatenate(([False], hashes[1:] == hashes[:-1]))
        told = again if later_only else again | np.concatenate((again[1:], [False]))
        first = np.flatnonzero(~again)
        spread = np.frexp(np.diff(np.append(first, len(hashes))))[1].astype(np.uint8)[np.cumsum(~again) - 1]
        source = np.where(again, np.roll(origin, 1), -1).astype(np.int32)[told] if sources else None
        hashes, origin, spread = hashes[told], origin[told], spread[told]
        order = np.argsort(origin, kind="stable")
        found, first = np.unique(origin[order], return_index=True)
        cut = lambda x: np.split(x[order], first[1:])[:len(found)]
        return pa.table({"_chunk": pa.array(found, pa.int32()), "_hashes": pa.array([pack(h) for h in cut(hashes)], pa.binary()),
                         "_spread": pa.array([s.tobytes() for s in cut(spread)], pa.binary()),
                         **({"_source": pa.array([s.tobytes() for s in cut(source)], pa.binary())} if sources else {})})

    return sent.groupBy("_bucket").applyInArrow(meet, "_chunk int, _hashes binary, _spread binary" + ", _source binary" * sources)


def received(table: pa.Table) -> np.ndarray:
    """All hashes that a chunk was told of, sorted."""
    parts = [unpack(p) for p in table.column("_hashes").to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def contains(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is among the sorted ``found``."""
    if not len(found):
        return np.zeros(len(hashes), bool)
    return found[np.minimum(np.searchsorted(found, hashes), len(found) - 1)] == hashes


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth[:size], dtype=np.int32) > 0


def seen_earlier(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whether each item's hash also occurs at an item of smaller rank."""
    order = np.lexsort((ranks, hashes))
    h, r = hashes[order], ranks[order]
    new = np.concatenate(([True], h[1:] != h[:-1]))[:len(h)]
    out = np.zeros(len(h), bool)
    out[order] = r > r[np.flatnonzero(new)][np.cumsum(new) - 1] if len(h) else False
    return out
