"""Runs of repeating words against a plain search of all periods."""

import random

import pytest

from reviewlens.llm import periodic_runs


def plain_runs(words, min_words):
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = max(end - period, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating_texts(n):
    """Made-up texts of few words, many of them with repeating parts."""
    rng = random.Random(3)
    texts = []
    for i in range(n):
        words = []
        while len(words) < rng.randint(0, 90):
            part = [rng.choice("abcdé"[:2 + i % 4]) for _ in range(rng.randint(1, 9))]
            words += part * rng.choice([1, 1, 2, 3, 7])
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_equal_a_plain_search(min_words):
    for text in repeating_texts(150):
        words = text.split()
        found = [r for r in periodic_runs.runs([ord(w) for w in words]) if r[1] >= min_words]
        assert sorted(found) == plain_runs(words, min_words), text


def test_documents(spark, corpus):
    """Whole documents, cut into slices or not, with odd ones among them."""
    made = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(repeating_texts(200))], "doc_id long, text string")
    docs = corpus.withColumn("runs", corpus.lang).unionByName(made, allowMissingColumns=True)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = periodic_runs.periodic_runs(docs, "doc_id", "text").collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id].split()
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words)
        assert runs == (plain_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)])
        assert row.collapsed_text == collapse(words, runs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id string, text string")
    assert periodic_runs.periodic_runs(docs, "id", "text").count() == 0
