"""Runs of repeating words inside documents: ``a b a b a b`` and longer.

A run is a stretch of consecutive words with a smallest period that fits into
it at least twice, and that no neighbouring word extends. Each document is
searched by itself with a suffix automaton of its words. Every appended word
visits the automaton's states for the text's ends, from the longest to the
empty one. Ends that occurred last at the same place form a segment of that
path; the distance to this place, when it is no longer than the segment's
longest end, is the period of a repetition that closes here. A link-cut tree
keeps the segments, so that visiting and recolouring a path takes logarithmic
time on average, however often the words repeat.

Most words can't be part of a run, as none of the word groups around them
comes again nearby. These are left out before an automaton is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import slices
from reviewlens.llm.chunks import covered
from reviewlens.llm.hashing import mix, word_hashes

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, key: str, text: str, min_words: int = 12) -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed_text`` of every document.

    Words are separated by spaces and the controls 9 to 13. ``runs`` lists the
    runs of at least ``min_words`` words and two periods by start and period,
    with word numbers from 0. ``collapsed_text`` keeps one period of each run:
    the words that no run holds after its first period, joined by one space.
    A null, empty or blank text has no words, no runs and an empty collapsed
    text. Rows are handled one by one, so null and repeated keys are kept, and
    other columns are ignored.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "_text"):
            starts, ends, firsts, hashes = word_hashes(data, offsets)
            found = runs_of_documents(hashes, firsts, min_words)
            at = np.array([(firsts[doc] + start + period, firsts[doc] + start + length)
                           for doc, runs in enumerate(found) for start, length, period in runs], np.int64).reshape(-1, 2)
            kept = ~covered(len(hashes), at[:, 0], at[:, 1])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(firsts)),
                 pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found], _RUNS),
                 join_words(data, offsets, starts, ends, firsts, kept)],
                names=[key, "n_words", "runs", "collapsed_text"])

    return docs.select(key, F.col(text).cast("string").alias("_text")).mapInArrow(
        find, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed_text string")


def join_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray,
               kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    closes = np.zeros(len(at), bool)  # the last kept word of its text
    last = np.searchsorted(at, firsts[1:]) - 1
    closes[last[last >= np.searchsorted(at, firsts[:-1])]] = True
    spaces = ends[at[~closes]]
    taken = covered(len(data), starts[at], ends[at])
    taken[spaces] = True
    out = data.copy()
    out[spaces] = 32
    bounds = np.concatenate(([0], np.cumsum(taken)))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds), pa.py_buffer(out[taken]))


def runs_of_documents(words: np.ndarray, firsts: np.ndarray, min_words: int) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each document, whose words are
    ``words[firsts[i]:firsts[i + 1]]``."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(firsts) - 1)]
    for begin, end in stretches(words, firsts, min_words // 2):
        doc = int(np.searchsorted(firsts, begin, side="right")) - 1
        shift = begin - int(firsts[doc])
        symbols = np.unique(words[begin:end], return_inverse=True)[1].tolist()
        found[doc] += [(start + shift, length, period) for start, length, period in runs(symbols) if length >= min_words]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def stretches(words: np.ndarray, firsts: np.ndarray, group: int) -> list[tuple[int, int]]:
    """Stretches of words that hold all runs of at least ``2 * group`` words.

    Each group of ``group`` words of such a run comes again in it, one period
    on or back, and the period is at most half the run. So a word stays only
    while such a group around it comes again within half its stretch."""
    n = len(words) - group + 1
    if n <= 1:
        return []
    hashes = np.zeros(n, np.uint64)
    for i in range(group):
        hashes = mix(hashes + words[i:i + n])
    doc = np.searchsorted(firsts, np.arange(n), side="right") - 1
    inside = np.arange(n) + group <= firsts[doc + 1]
    order = np.lexsort((hashes, doc))  # stable: by place within equal groups
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    same &= inside[order[1:]] & inside[order[:-1]]
    gap = np.where(same, np.diff(order), len(words))
    nearest = np.full(n, len(words), np.int64)
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    chosen = np.flatnonzero(nearest < len(words))
    while True:
        if not len(chosen):
            return []
        # Groups that overlap or touch in one document form a stretch.
        new = np.concatenate(([True], (np.diff(chosen) > group) | (np.diff(doc[chosen]) > 0)))
        begins = chosen[new]
        ends = chosen[np.append(np.flatnonzero(new)[1:] - 1, len(chosen) - 1)] + group
        stays = 2 * nearest[chosen] <= (ends - begins)[np.cumsum(new) - 1]
        if stays.all():
            return list(zip(begins.tolist(), ends.tolist()))
        chosen = chosen[stays]


def suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix link and longest length of each state, and the state of each prefix."""
    link, length, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for i, symbol in enumerate(symbols):
        new = len(link)
        link.append(0)
        length.append(i + 1)
        steps.append({})
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                split = len(link)
                link.append(link[target])
                length.append(length[at] + 1)
                steps.append(dict(steps[target]))
                link[target] = link[new] = split
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = split
                    at = link[at]
        prefixes.append(new)
        last = new
    return link, length, prefixes


def runs(symbols: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of at least two periods."""
    link, length, prefixes = suffix_automaton(symbols)
    visits = LastVisits(link)
    ends: dict[tuple[int, int], int] = {}
    for i, state in enumerate(prefixes):
        for deepest, before in visits.visit(state, i):
            period = i - before
            if length[deepest] >= period:  # both occurrences meet or overlap
                ends[i - length[deepest] - period + 1, period] = i
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]


class LastVisits:
    """A link-cut tree that knows when each node was last on a visited path.

    The nodes visited last at the same time form a path, kept as a splay tree
    by depth whose root holds that time. A visit joins all paths above a node
    into one."""

    def __init__(self, parents: list[int]):
        self.up = list(parents)  # in the splay tree, or from its root to the path above
        self.shallow, self.deep = [-1] * len(parents), [-1] * len(parents)
        self.time = [-1] * len(parents)

    def visit(self, node: int, now: int) -> list[tuple[int, int]]:
        """Visit all nodes from ``node`` to the root. Returns the paths met
        that had been visited before, each as its deepest node on the way and
        the time of that visit."""
        up, deep, time = self.up, self.deep, self.time
        met, below, at = [], -1, node
        while at >= 0:
            self.splay(at)
            if time[at] >= 0:
                met.append((at, time[at]))
            if deep[at] >= 0:
                time[deep[at]] = time[at]  # what lies deeper stays a path of its own
            deep[at] = below
            below, at = at, up[at]
        self.splay(node)
        time[node] = now
        return met

    def splay(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        up, shallow, deep = self.up, self.shallow, self.deep
        while (parent := up[node]) >= 0 and (shallow[parent] == node or deep[parent] == node):
            above = up[parent]
            if above >= 0 and (shallow[above] == parent or deep[above] == parent):
                self.rotate(parent if (shallow[above] == parent) == (shallow[parent] == node) else node)
            self.rotate(node)

    def rotate(self, node: int) -> None:
        """Exchange ``node`` with its parent."""
        up, shallow, deep = self.up, self.shallow, self.deep
        parent = up[node]
        above = up[parent]
        near, far = (shallow, deep) if shallow[parent] == node else (deep, shallow)
        inner = far[node]
        near[parent], far[node] = inner, parent
        self.time[node] = self.time[parent]  # of interest when the parent was the root
        if inner >= 0:
            up[inner] = parent
        up[parent], up[node] = node, above
        if above >= 0:
            if shallow[above] == parent:
                shallow[above] = node
            elif deep[above] == parent:
                deep[above] = node
