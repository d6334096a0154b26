"""Removal of long byte strings that an earlier document holds already.

A repeated string of ``width`` bytes is found through its anchor, a short gram
that its content selects, so only suffixes at anchors are sorted: a sparse
suffix array. Chunks of documents are the shards. A chunk sends the
surroundings of each anchor gram that another document also has to a hash
bucket. There the suffixes of all chunks are sorted together, one stable pass
per byte, first from the gram on and then by each byte before it, so no two
suffixes are compared. Neighbours' common prefixes then delimit the
intervals of equal strings, whose first document keeps its copy.

A chunk sends equal surroundings once. Documents that share a passage still
differ around it, so a gram with very many occurrences sends each of its
strings by itself, dealt by the whole string: then no bucket holds more than
one entry per chunk for any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import chunks
from reviewlens.llm.arrow_text import text_bytes
from reviewlens.llm.hashing import minimizers, mix, span_hashes, window_hashes

GRAM = 16
# Bytes whose hashes are worked out at once; small enough for a core's cache.
STRETCH = 1 << 17
# Chunks whose anchors, and chunks whose surroundings, fill one hash bucket.
CHUNKS_PER_BUCKET = 4
CHUNKS_PER_MERGE = 2
PAD = 255  # never part of UTF-8
# Occurrences from which on a gram's strings are dealt one by one; a merge takes
# about 400 bytes for each. Batches of documents report grams that they hold this often.
CROWD = 1 << 19
REPORTED = 8


def anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Hash, place and text of each anchor, and the first and last start of the
    strings of ``width`` bytes that select it. Strings stay within one text."""
    found = []
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + STRETCH, side="right")) - 1)
        base = offsets[row]
        hashes = window_hashes(data[base:offsets[end]], GRAM)
        at, low, high = (x + base for x in minimizers(hashes, width - GRAM + 1))
        text = np.searchsorted(offsets, at, side="right") - 1
        low, high = np.maximum(low, offsets[text]), np.minimum(high, offsets[text + 1] - width)
        own = low <= high
        found.append((hashes[at[own] - base], at[own], text[own], low[own], high[own]))
        row = end
    return tuple(np.concatenate(x) for x in zip(*found))


def crowded_grams(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Sorted hashes of the anchor grams with at least CROWD occurrences, which
    are few: at most one per CROWD bytes of text."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data, offsets = text_bytes(batch.column(0))
                found = anchors(data[offsets[0]:offsets[-1]], offsets - offsets[0], width)[0]
                grams, times = np.unique(found, return_counts=True)
                often = times >= REPORTED
                yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(times[often])], names=["gram", "times"])

    found = docs.select(text).mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    return np.sort(np.array([r.gram for r in found.filter(F.col("times") >= CROWD).collect()], np.int64).view(np.uint64))


def merge_shards(around: np.ndarray, ranks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each anchor's strings also occur at a smaller rank.

    ``around`` has a row per byte place and a column per anchor; the gram
    starts at row ``width - GRAM`` and PAD fills what lies outside the anchor's
    own strings. Returns, per anchor, the smallest and largest number of bytes
    by which such a string starts before the gram (-1 and -1 for none).
    """
    reach, n = width - GRAM, around.shape[1]
    order = np.arange(n)
    for place in range(len(around) - 1, reach - 1, -1):
        order = order[np.argsort(around[place][order], kind="stable")]
    # Common prefixes of neighbours, from the gram on.
    same, common = np.ones(max(n - 1, 0), bool), np.zeros(n, np.int64)
    for place in range(reach, len(around)):
        sorted_bytes = around[place][order]
        same &= sorted_bytes[1:] == sorted_bytes[:-1]
        common[1:] += same
    merged = order
    right = (around[width:] != PAD).sum(0)
    least, most = np.full(n, -1), np.full(n, -1)
    left_class, alive = np.zeros(n, np.int64), np.ones(n, bool)
    for before in range(reach + 1):
        if before:
            column = around[reach - before]
            alive &= column != PAD
            order = order[np.argsort(column[order], kind="stable")]
            new = _changes(column[order]) | _changes(left_class[order])
            left_class[order] = np.cumsum(new)
        right_class = np.empty(n, np.int64)
        right_class[merged] = np.cumsum(common < width - before)
        first = np.flatnonzero(_changes(left_class[order]) | _changes(right_class[order]))
        lowest = np.repeat(np.minimum.reduceat(ranks[order], first), np.diff(np.append(first, n)))
        earlier = np.zeros(n, bool)
        earlier[order] = lowest < ranks[order]
        earlier &= alive & (right >= reach - before)
        least[earlier & (least < 0)] = before
        most[earlier] = before
    return least, most


def _changes(x: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], x[1:] != x[:-1]))


def drop_repeated_bytes(docs: DataFrame, key: str, text: str, width: int = 50, carry: list[str] | None = None) -> DataFrame:
    """Remove each byte covered by a string of ``width`` bytes that also starts
    in a document with a smaller key; strings are judged on the input.

    Returns per document ``_key``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256``. Given columns to ``carry``, it
    returns these too, as the struct ``row``, and ``kept_text``: the text as it
    was where nothing is removed, else without characters that a cut left
    incomplete. So ``carry`` needn't hold the text. A null text is empty, but
    its ``kept_text`` is null. Documents with equal keys don't remove from each other.
    """
    if width <= GRAM:
        raise ValueError(f"width must exceed {GRAM}")
    placed, n = chunks.in_key_order(docs, key, text, carry)
    buckets, merges, reach = max(1, n // CHUNKS_PER_BUCKET), max(1, n // CHUNKS_PER_MERGE), width - GRAM
    crowded, steps = crowded_grams(docs, text, width), np.arange(-reach, width)

    def send(table: pa.Table) -> pa.Table:
        _, _, data, offsets = chunks.texts(table)
        return chunks.send(table.column("_chunk")[0].as_py(), anchors(data, offsets, width)[0], buckets)

    def surroundings(table: pa.Table, told: pa.Table) -> pa.Table:
        _, ranks, data, offsets = chunks.texts(table)
        hashes, at, owner, low, high = anchors(data, offsets, width)
        rank = ranks[owner]
        repeated = chunks.contains(chunks.received(told), hashes) | chunks.seen_earlier(hashes, rank) | chunks.seen_earlier(hashes, -rank)
        hashes, at, rank, low, high = (x[repeated] for x in (hashes, at, rank, low, high))
        # Each string of a crowded gram becomes an anchor with only that string.
        apart = chunks.contains(crowded, hashes)
        times = np.where(apart, high - low + 1, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hashes, at, rank, low, high, apart = (np.repeat(x, times) for x in (hashes, at, rank, low, high, apart))
        low = low + step
        high = np.where(apart, low, high)
        content = mix(span_hashes(data, low, high + width) + (at - low).astype(np.uint64))
        hashes = np.where(apart, content, hashes)
        # Of equal surroundings, the first of the smallest rank speaks for all.
        order = np.lexsort((rank, content))
        new = _changes(content[order])[:len(order)]
        head = np.empty(len(order), np.int64)
        head[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (reach, width)), reach + width)
        chunk, known, rows = table.column("_chunk")[0].as_py(), np.zeros(len(at), bool), []
        for bucket, own in chunks.by_bucket(hashes, merges):
            around = windows[at[own]]
            around[(steps < (low - at)[own, None]) | (steps >= (high + width - at)[own, None])] = PAD
            speaker = np.searchsorted(own, head[own])
            sent = (head[own] == own) | (around != around[speaker]).any(1)  # equal hashes don't prove equal bytes
            known[own] = ~sent & (rank[own] > rank[head[own]])
            asks = ~known[own]
            speaker = (np.cumsum(sent) - 1)[np.where(sent, np.arange(len(own)), speaker)]
            rows.append((bucket, around[sent].tobytes(), rank[own[sent]].astype(np.int32).tobytes(),
                         at[own[asks]].astype(np.int32).tobytes(), speaker[asks].astype(np.int32).tobytes()))
        # What repeats an earlier document of this chunk needs no answer.
        edges = np.diff(chunks.covered(len(data), low[known], high[known] + width).astype(np.int8), prepend=0, append=0)
        rows.append((chunk % merges, None, None, *(np.flatnonzero(edges == e).astype(np.int32).tobytes() for e in (1, -1))))
        columns = list(zip(*rows))
        return pa.table({"_bucket": pa.array(columns[0], pa.int32()), "_chunk": pa.array([chunk] * len(rows), pa.int32()),
                         **{name: pa.array(c, pa.binary()) for name, c in zip(("_around", "_rank", "_at", "_speaker"), columns[1:])}})

    def merge(table: pa.Table) -> pa.Table:
        asked = pc.is_valid(table.column("_around"))
        known, table = table.filter(pc.invert(asked)), table.filter(asked)
        out = list(zip(*(known.column(c).to_pylist() for c in ("_chunk", "_at", "_speaker"))))
        if len(table):
            shards = table.column("_chunk").to_numpy().astype(np.int64)
            rank, at, speaker = ([np.frombuffer(b, np.int32) for b in table.column(c).to_pylist()] for c in ("_rank", "_at", "_speaker"))
            sizes = np.array([len(r) for r in rank])
            ranks = (np.repeat(shards, sizes) << 32) + np.concatenate(rank)
            around = np.frombuffer(b"".join(table.column("_around").to_pylist()), np.uint8).reshape(-1, reach + width)
            least, most = merge_shards(np.ascontiguousarray(around.T), ranks, width)
            for shard, base, a, s in zip(shards, np.cumsum(sizes) - sizes, at, speaker):
                low, high = least[base + s], most[base + s]
                hit = high >= 0
                if hit.any():
                    out.append((shard, (a - high)[hit].astype(np.int32).tobytes(), (a - low + width)[hit].astype(np.int32).tobytes()))
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"_chunk": pa.array(columns[0], pa.int32()), "_starts": pa.array(columns[1], pa.binary()),
                         "_ends": pa.array(columns[2], pa.binary())})

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        keys, _, data, offsets = chunks.texts(table)
        starts, ends = (np.frombuffer(b"".join(spans.column(c).to_pylist()), np.int32) for c in ("_starts", "_ends"))
        gone = chunks.covered(len(data), starts, ends)
        begins = gone & np.concatenate(([True], ~gone[:-1]))[:len(gone)]
        cuts = offsets[:-1][np.diff(offsets) > 0]
        begins[cuts] = gone[cuts]
        total = lambda mask: np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        kept, bounds = data[~gone].tobytes(), offsets - np.searchsorted(np.flatnonzero(gone), offsets)
        bodies = [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        out = {"_key": keys, "n_bytes": np.diff(offsets), "n_removed": total(gone), "n_spans": total(begins),
               "kept_sha256": pa.array([hashlib.sha256(b).hexdigest() for b in bodies])}
        if carry:
            table, cut = chunks.ordered(table), out["n_removed"] > 0
            texts = pa.array([b.decode("utf-8", "ignore") if c else None for b, c in zip(bodies, cut)], pa.string())
            out |= {"kept_text": pc.if_else(pa.array(cut), texts, table.column("_text").cast(pa.string())), "row": table.column("_row")}
        return pa.table(out)

    told = chunks.shared_hashes(placed.groupBy("_chunk").applyInArrow(send, chunks.SENT), later_only=False)
    sent = placed.groupBy("_chunk").cogroup(told.select("_chunk", "_hashes").groupBy("_chunk")).applyInArrow(
        surroundings, "_bucket int, _chunk int, _around binary, _rank binary, _at binary, _speaker binary")
    spans = sent.groupBy("_bucket").applyInArrow(merge, "_chunk int, _starts binary, _ends binary")
    schema = "_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if carry:
        schema += f", kept_text string, row {placed.schema['_row'].dataType.simpleString()}"
    return placed.groupBy("_chunk").cogroup(spans.groupBy("_chunk")).applyInArrow(remove, schema)
