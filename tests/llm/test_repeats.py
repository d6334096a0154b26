"""Repeated passages, near copies and benchmark passages against brute force."""

import hashlib
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.llm import byte_repeats, chunks, components, decontamination, jaccard_join, word_repeats

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Several chunks even for small tables, so that chunks must exchange."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 4000)


def rows(df):
    return {r.doc_id: r.text for r in df.orderBy("doc_id").collect()}


def without_repeats(items, width, seen):
    own = [tuple(items[i:i + width]) for i in range(len(items) - width + 1)]
    gone = set()
    for i, window in enumerate(own):
        if window in seen:
            gone.update(range(i, i + width))
    seen.update(own)
    return [x for i, x in enumerate(items) if i not in gone]


def test_repeated_words(spark, corpus):
    found = {r._key: r for r in word_repeats.drop_repeated_words(corpus, "doc_id", "text", k=13, with_text=True).collect()}
    seen = set()
    for key, text in rows(corpus).items():
        words = (text or "").encode().split()
        kept = without_repeats(words, 13, seen)
        assert (found[key].n_words, found[key].n_removed) == (len(words), len(words) - len(kept))
        assert found[key].kept_text.encode() == b" ".join(kept)


def test_equal_hashes_of_different_words(spark, monkeypatch):
    """Made-up texts whose runs all hash alike: only equal words are removed."""
    monkeypatch.setattr(word_repeats, "window_hashes", lambda values, width: np.zeros(max(len(values) - width + 1, 0), np.uint64))
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    docs = spark.createDataFrame([(i, text(min(i, 38))) for i in range(40)], "doc_id long, text string")
    found = word_repeats.drop_repeated_words(docs, "doc_id", "text", k=13).collect()
    assert {r._key: r.n_removed for r in found} == {i: 60 * (i == 39) for i in range(40)}


@pytest.mark.parametrize("crowd", [1 << 19, 2])
def test_repeated_bytes(spark, corpus, monkeypatch, crowd):
    monkeypatch.setattr(byte_repeats, "CROWD", crowd, raising=False)
    monkeypatch.setattr(byte_repeats, "REPORTED", 1, raising=False)
    found = {r._key: r for r in byte_repeats.drop_repeated_bytes(corpus, "doc_id", "text", width=50, carry=corpus.columns).collect()}
    seen = set()
    for key, text in rows(corpus).items():
        kept = bytes(without_repeats((text or "").encode(), 50, seen))
        assert found[key].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert found[key].n_removed == len((text or "").encode()) - len(kept)
        assert found[key].row.text == text


def test_texts_without_repeats_return_as_they_were(spark):
    """So callers needn't carry the text beside itself. The texts are made up."""
    texts = {1: "a passage of twenty-eight by" * 3, 2: None, 3: "", 4: "of its own", 5: "new " + "a passage of twenty-eight by" * 3}
    docs = spark.createDataFrame([(k, t, k * 10) for k, t in texts.items()], "doc_id long, text string, n int")
    found = byte_repeats.drop_repeated_bytes(docs, "doc_id", "text", width=50, carry=["n"]).collect()
    assert {r._key: (r.kept_text, r.row.n) for r in found} == {k: (t if k < 5 else "new ", k * 10) for k, t in texts.items()}


def test_passage_of_all_documents_fills_no_merge(spark, monkeypatch, tmp_path):
    """Each chunk sends what its documents share once, and made-up text around
    it, which differs in every document, is spread over the merges."""
    rng = random.Random(6)
    own = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(60))
    passage = own() + own()
    docs = spark.createDataFrame([(i, own() + passage + own()) for i in range(400)], "doc_id long, text string")
    merge = byte_repeats.merge_shards

    def noted(around, ranks, width):
        most = max(Counter(a.tobytes() for a in around.T).values())
        (tmp_path / uuid.uuid4().hex).write_text(f"{around.shape[1]} {most} {len(set(ranks >> 32))}")
        return merge(around, ranks, width)

    monkeypatch.setattr(byte_repeats, "merge_shards", noted)
    monkeypatch.setattr(byte_repeats, "CROWD", 100, raising=False)
    monkeypatch.setattr(byte_repeats, "REPORTED", 1, raising=False)
    found = byte_repeats.drop_repeated_bytes(docs, "doc_id", "text", width=50).collect()
    assert sorted(r.n_removed >= 120 for r in found) == [False] + [True] * 399
    merges = [[int(x) for x in f.read_text().split()] for f in tmp_path.iterdir()]
    assert all(most <= shards for _, most, shards in merges)
    sizes = [size for size, _, _ in merges]
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


@pytest.mark.parametrize("n, percent, tree_sets", [(3, 90, 4000), (5, 80, 2)])
def test_near_copies(spark, corpus, monkeypatch, n, percent, tree_sets):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", tree_sets)
    found = {r._key: r for r in jaccard_join.near_copies(corpus, "doc_id", "text", n, percent).collect()}
    sets = {}
    for key, text in rows(corpus).items():
        w = (text or "").translate(A_TO_Z).encode().split()
        sets[key] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in sets}


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 12)]
    links = [*chain, (12, 3), (20, 25), (25, 20), (21, 25), (30, 30), (41, 40), (42, 40)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {
        *((i, 1) for i in range(2, 13)), (21, 20), (25, 20), (41, 40), (42, 40)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_passages(spark, corpus):
    texts = rows(corpus)
    items = [("b", texts[0][20:200]), ("a", texts[0][20:200].upper()), ("short", "Two words"), ("none", "!!"), ("null", None)]
    benchmark = spark.createDataFrame(items, "item string, text string")
    found = {r._key: r for r in decontamination.contamination(corpus, "doc_id", "text", benchmark, "item", "text").collect()}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = pattern.findall((text or "").translate(A_TO_Z))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    for key, text in texts.items():
        w, hit, held = pattern.findall((text or "").translate(A_TO_Z)), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    held |= names
        assert (found[key].n_words, found[key].n_hit, found[key]["items"]) == (len(w), len(hit), sorted(held))


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x x green blue"), (2, "green red x x x x blue"), (3, None)], "id long, text string")
    phrases = spark.createDataFrame([(7, ["blue", "red", "green"])], "phrase_id long, phrase array<string>")
    found = decontamination.proximity_matches(docs, "id", "text", phrases, within=5).collect()
    assert [(r._key, r.phrase_id, r.start) for r in found] == [(1, 7, 0)]


def test_empty_table(spark, corpus):
    none = corpus.limit(0)
    assert word_repeats.drop_repeated_words(none, "doc_id", "text").count() == 0
    assert byte_repeats.drop_repeated_bytes(none, "doc_id", "text").count() == 0
    assert jaccard_join.near_copies(none, "doc_id", "text").count() == 0


def test_chunks_hold_about_equally_many_bytes(spark):
    """Made-up texts of which the last hold nearly all bytes."""
    docs = spark.createDataFrame([(i, "x" * (20 if i < 2000 else 1000)) for i in range(2400)] + [(None, "null key"), (5, None)], "doc_id long, text string")
    placed, n = chunks.in_key_order(docs, "doc_id", "text", chunk_bytes=20_000)
    held, last = defaultdict(int), {}
    for row in placed.orderBy("_chunk", "_key").collect():
        assert row._chunk == 0 or row._key > last[row._chunk - 1]
        held[row._chunk] += len(row._text or "")
        last[row._chunk] = row._key
    assert sorted(held) == list(range(n)) and n == 23 and max(held.values()) < 2 * 20_000
