"""Groups of documents whose n-gram sets are nearly equal, by a prefix-tree join.

A document can only have a partner if few of its n-grams are its own. Chunks
exchange n-gram hashes to learn which others have too and how widespread they
are. Documents that keep too many to themselves are done; the rest meet through
their rarest shared n-grams, of which any partner must have at least one. Each
family of documents that met is joined exactly in a prefix tree.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import chunks
from reviewlens.llm.components import components
from reviewlens.llm.hashing import span_hashes, window_hashes, word_hashes
from reviewlens.session import new_work_dir

CHUNKS_PER_BUCKET = 2
# Sets that one prefix tree holds; larger families are joined part by part.
TREE_SETS = 4000


def ngram_sets(table: pa.Table, n: int) -> tuple[np.ndarray, ...]:
    """Keys and ranks of a chunk's documents, and the text and hash of each
    distinct n-gram, by text and hash. A text of fewer words is one n-gram."""
    keys, ranks, data, offsets = chunks.texts(table)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    _, _, first, hashes = word_hashes(data, offsets)
    owner = np.repeat(np.arange(len(keys)), np.diff(first))
    grams = window_hashes(hashes, n)
    whole = np.arange(len(grams)) + n <= first[owner[:len(grams)] + 1]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n))
    owner = np.concatenate((owner[:len(grams)][whole], short))
    grams = np.concatenate((grams[whole], span_hashes(hashes, first[short], first[short + 1])))
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])))[:len(owner)]
    return keys, ranks, owner[new], grams[new]


def near_copies(docs: DataFrame, key: str, text: str, n: int = 3, percent: int = 90) -> DataFrame:
    """``_key``, ``n_shingles`` and ``component_id`` per document.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two documents
    link when their sets of ``n``-word shingles have a Jaccard similarity of at
    least ``percent``; ``component_id`` is the smallest key reachable by links.
    Documents without words have no shingles and link with nothing. ``key`` is
    a unique integer; no link between sets that differ is lost.
    """
    spark = docs.sparkSession
    placed, count = chunks.in_key_order(docs, key, text)
    buckets = max(1, count // CHUNKS_PER_BUCKET)

    def send(table: pa.Table) -> pa.Table:
        return chunks.send(table.column("_chunk")[0].as_py(), ngram_sets(table, n)[-1], buckets)

    def profile(table: pa.Table, told: pa.Table) -> pa.Table:
        keys, ranks, owner, grams = ngram_sets(table, n)
        hashes = [chunks.unpack(p) for p in told.column("_hashes").to_pylist()]
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        spread = np.frombuffer(b"".join(told.column("_spread").to_pylist()), np.uint8)
        order = np.argsort(hashes)
        hashes, spread = hashes[order], spread[order]
        wide = chunks.contains(hashes, grams)
        rarity = np.zeros(len(grams), np.uint8)  # a property of the n-gram alone, as all documents must order alike
        rarity[wide] = spread[np.searchsorted(hashes, grams[wide])]
        rank = ranks[owner]
        shared = wide | chunks.seen_earlier(grams, rank) | chunks.seen_earlier(grams, -rank)
        size = np.bincount(owner, minlength=len(keys))
        spare = size - (size * percent + 99) // 100 - np.bincount(owner[~shared], minlength=len(keys))
        bounds = np.concatenate(([0], np.cumsum(size)))
        digest = np.zeros(len(keys), np.uint64)
        np.add.at(digest, owner, grams)
        meet, sets = [], []
        for i in range(len(keys)):
            if spare[i] < 0 or not size[i]:
                meet.append(None)
                sets.append(None)
                continue
            own = slice(bounds[i], bounds[i + 1])
            held = np.flatnonzero(shared[own])
            first = held[np.lexsort((grams[own][held], rarity[own][held]))][:spare[i] + 1]
            meet.append(grams[own][first].view(np.int64))
            sets.append(chunks.pack(grams[own]))
        return pa.table({"_key": keys, "_size": size, "_digest": digest.view(np.int64),
                         "_meet": pa.array(meet, pa.list_(pa.int64())), "_set": pa.array(sets, pa.binary())})

    told = chunks.shared_hashes(placed.groupBy("_chunk").applyInArrow(send, chunks.SENT), later_only=False)
    path = new_work_dir(spark, "ngram-sets")
    (placed.groupBy("_chunk").cogroup(told.groupBy("_chunk"))
     .applyInArrow(profile, "_key long, _size long, _digest long, _meet array<long>, _set binary").write.parquet(path))
    profiles = spark.read.parquet(path)

    # Equal sets are one class, joined through its smallest key.
    classes = (profiles.filter("_size > 0").groupBy("_digest", "_size")
               .agg(F.min("_key").alias("_first"), F.count("*").alias("_n")))
    equal = (profiles.select("_key", "_digest", "_size").join(classes.filter("_n > 1"), ["_digest", "_size"])
             .filter("_key <> _first").select(F.col("_key").alias("a"), F.col("_first").alias("b")))
    alone = profiles.filter("_meet is not null").join(
        classes.select(F.col("_first").alias("_key")), "_key", "left_semi")

    # Families: documents that met through any of their rarest shared n-grams.
    met = alone.select("_key", F.explode("_meet").alias("_gram"))
    centres = met.groupBy("_gram").agg(F.min("_key").alias("b"), F.count("*").alias("_n")).filter("_n > 1")
    families = components(met.join(centres, "_gram").select(F.col("_key").alias("a"), "b"))
    member = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    parts = (member.groupBy("root").count()
             .select("root", F.ceil(F.col("count") / TREE_SETS).cast("int").alias("_parts")))
    # Every two parts of a family meet in one task.
    dealt = (member.join(parts, "root").withColumn("_own", F.pmod(F.xxhash64("node"), "_parts").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .select(F.col("node").alias("_key"), "root", F.least("_own", "_other").alias("_low"),
                     F.greatest("_own", "_other").alias("_high")))

    def join(table: pa.Table) -> pa.Table:
        links = tree_links(table.column("_key").to_numpy(), [chunks.unpack(s) for s in table.column("_set").to_pylist()], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = (alone.select("_key", "_set").join(dealt, "_key").groupBy("root", "_low", "_high")
             .applyInArrow(join, "a long, b long"))
    found = components(links.unionByName(equal))
    return (profiles.select("_key", F.col("_size").alias("n_shingles"))
            .join(found.withColumnRenamed("node", "_key"), "_key", "left")
            .select("_key", "n_shingles", F.coalesce("root", "_key").alias("component_id")))


class Node:
    """A run of n-grams that all sets below share, in the tree's order."""

    __slots__ = ("grams", "children", "held", "least", "most", "united")

    def __init__(self, grams: np.ndarray, held: int | None, size: int):
        self.grams, self.held = grams, held
        self.children: dict[int, Node] = {}
        self.least = self.most = size  # set sizes below
        self.united = held  # some set below, if all of them are known to be connected


def tree_links(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    Sets enter the tree by size, the n-grams that most of them have first, so
    near copies share long paths. Before a set enters, it walks the tree and
    carries its overlap along. It leaves a subtree when even all that is left
    on both sides could not make the pair similar, or when everything below is
    connected to it already.
    """
    grams, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(grams), np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(grams))
    bounds = np.cumsum([0, *map(len, sets)])
    ordered = [np.sort(place[which[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    parent = list(range(len(sets)))
    links: list[tuple[int, int]] = []
    mine = np.zeros(len(grams), bool)
    root = Node(np.zeros(0, np.int64), None, 0)
    root.least = sys.maxsize

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def visit(node: Node, x: int, overlap: int) -> None:
        size = len(ordered[x])
        if node.united is not None and find(node.united) == find(x):
            return
        overlap += int(np.count_nonzero(mine[node.grams]))
        passed = int(np.searchsorted(ordered[x], node.grams[-1], side="right")) if len(node.grams) else 0
        if (100 + percent) * (overlap + size - passed) < percent * (size + node.least) or 100 * node.most < percent * size:
            return
        if node.held is not None and (100 + percent) * overlap >= percent * (size + len(ordered[node.held])):
            a, b = find(node.held), find(x)
            if a != b:
                parent[a] = b
                links.append((int(keys[node.held]), int(keys[x])))
        for child in node.children.values():
            visit(child, x, overlap)
        below = [child.united for child in node.children.values()] + [node.held] * (node.held is not None)
        if below and all(i is not None for i in below) and len({find(i) for i in below}) == 1:
            node.united = below[0]

    def insert(x: int) -> None:
        node, rest, size = root, ordered[x], len(ordered[x])
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if node.united is not None and find(node.united) != find(x):
                node.united = None
            if not len(rest):
                node.held = x
                return
            child = node.children.get(int(rest[0]))
            if child is None:
                node.children[int(rest[0])] = Node(rest, x, size)
                return
            m = min(len(rest), len(child.grams))
            differ = np.flatnonzero(rest[:m] != child.grams[:m])
            common = int(differ[0]) if len(differ) else m
            if common < len(child.grams):  # split the run where the two part
                upper = Node(child.grams[:common], None, child.least)
                upper.most, upper.united = child.most, child.united
                child.grams = child.grams[common:]
                upper.children[int(child.grams[0])] = child
                node.children[int(rest[0])] = child = upper
            node, rest = child, rest[common:]

    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(sets) + 1000))
    for x in sorted(range(len(sets)), key=lambda i: (len(ordered[i]), keys[i])):
        mine[ordered[x]] = True
        visit(root, x, 0)
        mine[ordered[x]] = False
        insert(x)
    return links
