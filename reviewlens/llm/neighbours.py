"""Approximate nearest neighbours by adaptive dimension scans of probed lists.

Vectors are dealt to the lists of their nearest centroids. A query visits its
nearest lists; within one, candidates are rotated at random and compared one
block of dimensions at a time. The partial distance over a random rotation
estimates the full one, so a hypothesis test abandons most candidates after a
few blocks. Distances of the survivors are exact, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Centroids come from this many vectors at most, chosen by hash.
SAMPLE_VECTORS = 20_000
VECTORS_PER_LIST = 500
MOST_LISTS = 1000
# Sampled queries whose true neighbours say how many lists to visit.
TESTED_QUERIES = 200
# Rows of a list, and queries to it, that one task compares.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000
COLUMN_BLOCK = 16
# Width of the test: larger abandons fewer candidates and misses fewer neighbours.
SLACK = 2.1
# Squared distance, as a share of the query's squared norm, that rounding in the rotation may feign.
ROUNDING = 1e-12


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``_v`` (array of doubles) of the vectors that can be compared.

    Null and zero vectors, vectors with a null or non-finite component, and
    vectors whose length is not the table's most common are left out."""
    v = F.col(vector).cast("array<double>")
    sound = df.select(key, v.alias("_v")).filter(F.col(key).isNotNull() & F.col("_v").isNotNull()).filter(
        F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("_v", lambda x: x != 0))
    size = sound.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("_v") == (size["n"] if size else 0))


def centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """k-means centres of a sample."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        near = nearest(sample, centres, 1)[:, 0]
        count = np.bincount(near, minlength=lists)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Indices of the ``n`` nearest centres of each row, nearest first."""
    distance = (centres ** 2).sum(1) - 2 * x @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def lists_for_recall(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query has to visit so that they hold the
    share ``recall`` of the ``k`` nearest vectors, measured for TESTED_QUERIES
    of the sample. In a thinner sample neighbours lie further apart than in the
    table, so the number errs on the safe side."""
    own = nearest(sample, centres, 1)[:, 0]
    needed = []
    for i in range(min(TESTED_QUERIES, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        place = np.empty(len(centres), np.int64)
        place[nearest(sample[i:i + 1], centres, len(centres))[0]] = np.arange(len(centres))
        needed.append(place[own[np.argsort(distance, kind="stable")[:min(k, len(sample) - 1)]]])
    visits = np.sort(np.concatenate(needed))
    return int(visits[min(int(np.ceil(recall * len(visits))), len(visits)) - 1]) + 1


def nearest_neighbours(df: DataFrame, key: str, vector: str, query: str, k: int = 10, recall: float = 0.98) -> DataFrame:
    """The ``k`` nearest found rows of each row that matches the SQL condition
    ``query``: ``query_id``, ``rank`` (from 1), ``key``, ``score`` (Euclidean).

    A query visits as many of its nearest lists as hold the share ``recall`` of
    the true neighbours of sampled queries, and goes on to further lists until
    these hold ``k`` candidates. Every row is in one list.
    Ties go to the smaller key. ``key`` must be unique.
    """
    spark = df.sparkSession
    kind = df.schema[key].dataType.simpleString()
    rows = usable_vectors(df, key, vector)
    count = rows.count()
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64(key), key).limit(SAMPLE_VECTORS).select("_v").collect()], float)
    if count < 2:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")
    lists = max(1, min(MOST_LISTS, count // VECTORS_PER_LIST, len(sample) // 20))
    centres = centroids(sample, lists)
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(sample.shape[1],) * 2))[0]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            yield batch.append_column("_list", pa.array(nearest(x, centres, 1)[:, 0].astype(np.int32)))

    listed = rows.mapInArrow(assign, f"`{key}` {kind}, _v array<double>, _list int")
    sizes = np.zeros(lists, np.int64)
    for found in listed.groupBy("_list").count().collect():  # at most MOST_LISTS rows
        sizes[found["_list"]] = found["count"]
    least = lists_for_recall(sample, centres, k, recall)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = nearest(_matrix(batch.column(1)), centres, lists)
            enough = (np.cumsum(sizes[order], 1) <= k).sum(1) + 1  # k others besides the query itself
            near = [row[:max(least, n)] for row, n in zip(order, enough)]
            at = np.repeat(np.arange(len(near)), [len(row) for row in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                 pa.array(np.concatenate(near).astype(np.int32))], names=["query_id", "_v", "_list"])

    # Large lists, and lists that many queries visit, are compared block by block.
    blocks = spark.createDataFrame(
        [(i, int(-(-n // BLOCK_VECTORS)) or 1, int(-(-n // BLOCK_QUERIES)) or 1) for i, n in enumerate(sizes)],
        "_list int, _blocks int, _query_blocks int")
    candidates = (listed.join(F.broadcast(blocks), "_list")
                  .withColumn("_b", F.pmod(F.xxhash64(key), "_blocks").cast("int"))
                  .withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_query_blocks") - 1))))
    queries = (rows.filter(query).mapInArrow(visit, f"query_id {kind}, _v array<double>, _list int")
               .join(F.broadcast(blocks), "_list")
               .withColumn("_q", F.pmod(F.xxhash64("query_id"), "_query_blocks").cast("int"))
               .withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values(key)
            keys, x = held[key].to_numpy(), np.stack(held["_v"].to_numpy())
            turned = np.ascontiguousarray((x @ rotation).T)
            for one, v in zip(asked["query_id"], asked["_v"]):
                at, distance = scan(x, turned, v, v @ rotation, k, keys != one)
                out.append(pd.DataFrame({"query_id": one, key: keys[at], "score": distance}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], key: [], "score": []})

    found = (queries.select("_list", "_b", "_q", "query_id", "_v").groupBy("_list", "_b", "_q")
             .cogroup(candidates.select("_list", "_b", "_q", key, "_v").groupBy("_list", "_b", "_q"))
             .applyInPandas(compare, f"query_id {kind}, `{key}` {kind}, score double"))
    order = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")


def scan(x: np.ndarray, turned: np.ndarray, v: np.ndarray, v_turned: np.ndarray, k: int,
         allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact distances of the k nearest rows of ``x`` found.

    ``turned`` holds the rotated vectors by dimension. The first block ranks
    the candidates; the exact distances of the best few bound the rest, and
    these few are never abandoned."""
    size, noise = len(turned), ROUNDING * float(v_turned @ v_turned)
    alive = np.flatnonzero(allowed)
    partial = ((turned[:COLUMN_BLOCK, alive] - v_turned[:COLUMN_BLOCK, None]) ** 2).sum(0)
    if len(alive) > k:
        first = alive[np.argpartition(partial, k - 1)[:k]]
        bound = float(((x[first] - v) ** 2).sum(1).max())
        for done in range(COLUMN_BLOCK, size + COLUMN_BLOCK, COLUMN_BLOCK):
            seen = min(done, size)
            keep = partial * (size / seen) <= bound * (1 + (SLACK / np.sqrt(seen) if seen < size else 1e-9)) ** 2 + noise
            alive, partial = alive[keep], partial[keep]
            if done >= size:
                break
            partial = partial + ((turned[done:done + COLUMN_BLOCK, alive] - v_turned[done:done + COLUMN_BLOCK, None]) ** 2).sum(0)
        alive = np.union1d(alive, first)
    distance = np.sqrt(((x[alive] - v) ** 2).sum(1))
    best = np.argsort(distance, kind="stable")[:k]
    return alive[best], distance[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
