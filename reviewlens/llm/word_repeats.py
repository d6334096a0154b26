"""Removal of word sequences that an earlier document holds already.

Every run of ``k`` words is an edge of a de Bruijn graph over the corpus,
joining the node of its first k - 1 words to that of its last. Edges that an
earlier document has too are found by exchanging their hashes between chunks.
Repeated edges that follow each other and lead to the same earlier chunk compact
into paths. Equal hashes don't prove equal words, so each path's words travel to
that chunk and are compared with those that stand there. The source is always
the last chunk before that has the edge, so no chunk answers for a passage more
than once, however many documents share it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewlens.llm import chunks
from reviewlens.llm.hashing import window_hashes, word_hashes, words

# Chunks whose edges fill one hash bucket.
CHUNKS_PER_BUCKET = 2


def word_ids(*parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """A number for each word of each ``(data, starts, ends)``; only equal words
    have equal numbers."""
    sizes = np.concatenate([ends - starts for _, starts, ends in parts])
    letters = np.concatenate([data[chunks.covered(len(data), starts, ends)] for data, starts, ends in parts])
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    ids = words.dictionary_encode().indices.to_numpy()
    return np.split(ids, np.cumsum([len(starts) for _, starts, _ in parts])[:-1])


def same_run(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, k: int) -> np.ndarray:
    """Whether the ``k`` words from each place ``at`` of ``a`` equal those from ``bt`` of ``b``."""
    same = np.ones(len(at), bool)
    for i in range(k):
        same &= a[at + i] == b[bt + i]
    return same


def first_equal(ids: np.ndarray, at: np.ndarray, hashes: np.ndarray, other: np.ndarray, bt: np.ndarray,
                wanted: np.ndarray, k: int) -> np.ndarray:
    """Index of the first edge ``at`` with the same words as each edge ``bt``
    of ``other``, or -1. ``hashes``, of the edges ``at``, are sorted."""
    if not len(at):
        return np.full(len(bt), -1)
    found = np.minimum(np.searchsorted(hashes, wanted), len(at) - 1)
    same = same_run(ids, at[found], other, bt, k)
    for i in np.flatnonzero(~same & (hashes[found] == wanted)):  # different words with equal hashes: very rare
        rest = np.arange(found[i], np.searchsorted(hashes, wanted[i], side="right"))
        equal = rest[same_run(ids, at[rest], other, np.full(len(rest), bt[i]), k)]
        if len(equal):
            found[i], same[i] = equal[0], True
    return np.where(same, found, -1)


def paths(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last item of each run; ``follows`` tells whether an item continues the one before."""
    first = np.flatnonzero(~follows)
    return first, np.append(first[1:], len(follows))[:len(first)] - 1


def drop_repeated_words(docs: DataFrame, key: str, text: str, k: int = 13, with_text: bool = False) -> DataFrame:
    """Remove each word covered by a run of ``k`` words that also starts in a
    document with a smaller key; runs are judged on the input.

    Words are separated by ASCII white space. Returns per document ``_key``,
    ``n_words``, ``n_removed``, ``n_spans``, ``kept_sha256`` (of the kept words
    joined by single spaces) and, with ``with_text``, ``kept_text``. A null
    text has no words. Documents with equal keys don't remove from each other.
    """
    placed, n = chunks.in_key_order(docs, key, text)
    buckets = max(1, n // CHUNKS_PER_BUCKET)

    def edges(table: pa.Table) -> tuple:
        keys, ranks, data, offsets = chunks.texts(table)
        starts, ends, first, hashes = word_hashes(data, offsets)
        owner = np.repeat(np.arange(len(keys)), np.diff(first))
        hashes = window_hashes(hashes, k)
        whole = np.flatnonzero(np.arange(len(hashes)) + k <= first[owner[:len(hashes)] + 1])
        return keys, ranks, data, offsets, starts, ends, first, owner, whole, hashes[whole]

    def send(table: pa.Table) -> pa.Table:
        return chunks.send(table.column("_chunk")[0].as_py(), edges(table)[-1], buckets)

    def ask(table: pa.Table, told: pa.Table) -> pa.Table:
        """A row for each earlier chunk with the paths that lead there, and one
        for this chunk itself with its repeated edges and which edge speaks for each."""
        keys, ranks, data, offsets, starts, ends, first, owner, at, hashes = edges(table)
        known = chunks.received(told)
        sources = [(chunks.unpack(h), np.frombuffer(s, np.int32)) for h, s in zip(*(told.column(c).to_pylist() for c in ("_hashes", "_source")))]
        source = np.full(len(at), -1)
        if sources:
            order = np.argsort(np.concatenate([h for h, _ in sources]), kind="stable")
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            source = np.where(known[place] == hashes, np.concatenate([s for _, s in sources])[order][place], -1)
        rank = ranks[owner[at]]
        ids, = word_ids((data, starts, ends))
        order = np.lexsort((rank, hashes))
        speaker = order[first_equal(ids, at[order], hashes[order], ids, at, hashes, k)] if len(at) else at
        near = rank[speaker] < rank
        rows, chunk = [], table.column("_chunk")[0].as_py()
        asks = np.flatnonzero((source >= 0) & (speaker == np.arange(len(at))))
        begin, end = paths(_follows(at[asks]) & _follows(source[asks], 0))
        begin, end, to = at[asks[begin]], at[asks[end]] + k, source[asks[begin]]
        order = np.argsort(to, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(to[order])) + 1) if len(order) else []:
            low, high = starts[begin[own]], ends[end[own] - 1]
            rows.append((int(to[own[0]]), begin[own].astype(np.int32).tobytes(), (high - low).astype(np.int32).tobytes(),
                         b"".join(data[a:b].tobytes() for a, b in zip(low, high))))
        repeated = np.flatnonzero(near | (source[speaker] >= 0))
        spoken = np.where(near, -1, at[speaker])[repeated]  # -1: an earlier document of this chunk has it
        begin, end = paths(_follows(at[repeated]) & (_follows(spoken) & (spoken > 0) | _follows(spoken, 0) & (spoken < 0)))
        rows.append((chunk, *(x.astype(np.int32).tobytes() for x in (at[repeated[begin]], end - begin + 1, spoken[begin]))))
        columns = list(zip(*rows))
        return pa.table({"_to": pa.array(columns[0], pa.int32()), "_chunk": pa.array([chunk] * len(rows), pa.int32()),
                         **{name: pa.array(c, pa.binary()) for name, c in zip(("_places", "_sizes", "_words"), columns[1:])}})

    def compare(table: pa.Table, asked: pa.Table) -> pa.Table:
        """Pass on the chunk's own row, and name the edges of others whose words differ from those here."""
        own = pc.equal(asked.column("_to"), asked.column("_chunk"))
        out, asked = asked.filter(own).select(["_chunk", "_places", "_sizes", "_words"]).to_pylist(), asked.filter(pc.invert(own))
        if len(asked):
            _, _, data, _, starts, ends, _, _, at, hashes = edges(table)
            order = np.argsort(hashes, kind="stable")
            places, sizes = ([np.frombuffer(b, np.int32) for b in asked.column(c).to_pylist()] for c in ("_places", "_sizes"))
            sent = np.frombuffer(b"".join(asked.column("_words").to_pylist()), np.uint8)
            begin, end, first, wanted = word_hashes(sent, np.concatenate(([0], np.cumsum(np.concatenate(sizes), dtype=np.int64))))
            path = np.repeat(np.arange(len(first) - 1), np.diff(first))
            wanted = window_hashes(wanted, k)
            bt = np.flatnonzero(np.arange(len(wanted)) + k <= first[path[:len(wanted)] + 1])
            here, there = word_ids((data, starts, ends), (sent, begin, end))
            wrong = bt[first_equal(here, at[order], hashes[order], there, bt, wanted[bt], k) < 0]
            place = np.concatenate(places)[path[wrong]] + wrong - first[path[wrong]]
            asker = np.repeat(asked.column("_chunk").to_numpy(), [len(p) for p in places])[path[wrong]]
            out += [{"_chunk": c, "_places": place[asker == c].astype(np.int32).tobytes()} for c in np.unique(asker).tolist()]
        return pa.Table.from_pylist(out, pa.schema([("_chunk", pa.int32()), *((c, pa.binary()) for c in ("_places", "_sizes", "_words"))]))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _, data, offsets = chunks.texts(table)
        starts, ends, first = words(data, offsets)
        owner = np.repeat(np.arange(len(keys)), np.diff(first))
        own = pc.is_valid(answers.column("_sizes"))
        begin, size, spoken = (np.frombuffer(b"".join(answers.filter(own).column(c).to_pylist()), np.int32).astype(np.int64)
                               for c in ("_places", "_sizes", "_words"))
        wrong = np.frombuffer(b"".join(answers.filter(pc.invert(own)).column("_places").to_pylist()), np.int32)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at, spoken = np.repeat(begin, size) + step, np.repeat(spoken, size)
        at = at[(spoken < 0) | ~np.isin(spoken + step, wrong)]
        gone = chunks.covered(len(starts), at, at + k)
        kept = np.flatnonzero(~gone)
        # Keep each kept word and, unless it is its text's last, the space after it.
        mask = chunks.covered(len(data), starts[kept], ends[kept])
        mask[ends[kept[:-1][owner[kept[1:]] == owner[kept[:-1]]]]] = True
        clean = np.where((data == 32) | (data >= 9) & (data <= 13), np.uint8(32), data)[mask].tobytes()
        bounds = offsets - np.searchsorted(np.flatnonzero(~mask), offsets)
        bodies = [clean[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        begins = gone & np.concatenate(([True], ~gone[:-1] | (owner[1:] != owner[:-1])))[:len(gone)]
        out = {"_key": keys, "n_words": np.diff(first), "n_removed": np.bincount(owner[gone], minlength=len(keys)),
               "n_spans": np.bincount(owner[begins], minlength=len(keys)),
               "kept_sha256": pa.array([hashlib.sha256(b).hexdigest() for b in bodies])}
        return pa.table(out | ({"kept_text": pa.array(bodies, pa.binary()).cast(pa.string())} if with_text else {}))

    told = chunks.shared_hashes(placed.groupBy("_chunk").applyInArrow(send, chunks.SENT), later_only=True, sources=True)
    asked = placed.groupBy("_chunk").cogroup(told.select("_chunk", "_hashes", "_source").groupBy("_chunk")).applyInArrow(
        ask, "_to int, _chunk int, _places binary, _sizes binary, _words binary")
    answers = placed.groupBy("_chunk").cogroup(asked.groupBy("_to")).applyInArrow(
        compare, "_chunk int, _places binary, _sizes binary, _words binary")
    schema = "_key long, n_words long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    return placed.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(remove, schema)


def _follows(x: np.ndarray, step: int = 1) -> np.ndarray:
    """Whether each item is the one before it plus ``step``."""
    return np.concatenate(([False], np.diff(x) == step))[:len(x)]
