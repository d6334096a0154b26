"""Vectorised 64-bit hashes of byte spans, words and sliding windows."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # any odd number; its powers have inverses modulo 2**64
STRETCH = 1 << 18  # values whose hashes are worked out at once; the powers that workers keep are about as many
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds; equal contents
    hash equally wherever they lie. Spans are taken by stretches of their
    starts, so that memory stays small beside long ``values``."""
    if len(values) > 2 * STRETCH:
        out, part = np.empty(len(starts), np.uint64), starts // STRETCH
        for p in np.unique(part):
            own, base = part == p, int(p) * STRETCH
            out[own] = _span_hashes(values[base:int(ends[own].max())], starts[own] - base, ends[own] - base)
        return out
    return _span_hashes(values, starts, ends)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` consecutive values."""
    out = np.empty(max(len(values) - width + 1, 0), np.uint64)
    for begin in range(0, len(out), STRETCH):
        part = values[begin:begin + STRETCH + width - 1]
        starts = np.arange(len(part) - width + 1)
        out[begin:begin + STRETCH] = _span_hashes(part, starts, starts + width)
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the words of back-to-back texts, and each text's first word.

    A word is a run of bytes other than space and the controls 9 to 13. Words
    never cross from one text into the next. The third array has one entry per
    text plus the total number of words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # two texts meet inside what looks like one word
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                stretch: int = 1 << 18) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``words`` and a hash of each, worked out over about ``stretch`` bytes at
    a time so that memory stays small beside the texts."""
    found, row, total = [], 0, 0
    firsts = [np.zeros(1, np.int64)]
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + stretch, side="right")) - 1)
        base = offsets[row]
        part = data[base:offsets[end]]
        starts, ends, first = words(part, offsets[row:end + 1] - base)
        found.append((starts + base, ends + base, span_hashes(part, starts, ends)))
        firsts.append(first[1:] + total)
        row, total = end, total + len(starts)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return starts, ends, np.concatenate(firsts), hashes


def minimizers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that hold the smallest hash (the leftmost on ties) of some
    window of ``width`` consecutive hashes, and the first and last window that
    selects each. Equal windows select the same place within them, whatever
    surrounds them."""
    n = len(hashes) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    low, span = hashes, 1
    at = np.arange(len(hashes))
    while span < width:  # minima of windows of doubling size
        step = min(span, width - span)
        size = len(low) - step
        right = low[step:] < low[:size]
        low, at = np.where(right, low[step:], low[:size]), np.where(right, at[step:], at[:size])
        span += step
    at = at[:n]  # never decreases
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return at[first], first, np.concatenate((first[1:], [n])) - 1
