"""Hashes of spans depend on their contents alone, also in long texts."""

import numpy as np

from reviewlens.llm import hashing


def test_spans_of_long_texts(monkeypatch):
    monkeypatch.setattr(hashing, "STRETCH", 64)
    rng = np.random.default_rng(1)
    values = rng.integers(0, 3, 1000)
    starts = rng.integers(0, 990, 400)
    ends = np.minimum(starts + rng.integers(0, 300, 400), 1000)
    found = hashing.span_hashes(values, starts, ends)
    alone = [hashing.span_hashes(values[a:b], np.array([0]), np.array([b - a]))[0] for a, b in zip(starts, ends)]
    assert found.tolist() == [int(h) for h in alone]
    windows = hashing.window_hashes(values, 7)
    assert windows.tolist() == hashing.span_hashes(values, np.arange(994), np.arange(994) + 7).tolist()
    assert len(hashing.window_hashes(values[:6], 7)) == 0 and len(hashing.span_hashes(values, starts[:0], ends[:0])) == 0
