"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from reviewlens.llm import spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, ratio=10):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        yield (word, row[0], root, *row[1:])


def made_up_counts():
    """Words of few letters, their misspellings, anagrams and chains of ever more frequent forms."""
    rng = random.Random(8)
    counts = {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaab": 200, "aaaaaabb": 2000, "a" * 3000: 4, "a" * 3001: 40, "àéîõü÷ÿ": 3}
    for _ in range(150):
        word = [rng.choice("abcdé") for _ in range(rng.randint(7, 12))]
        counts["".join(word)] = rng.choice([2, 30, 500])
        for _ in range(3):
            at, change = rng.randrange(len(word)), rng.randrange(3)
            other = word[:at] + ([rng.choice("abcdé")] if change else []) + word[at + (change < 2):]
            if len(other) >= 7:
                counts["".join(other)] = rng.choice([2, 3, 60])
    return counts


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = made_up_counts()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = spelling_variants.spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain(counts), key=str)


def test_words_of_whole_texts(spark, corpus, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 10)
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in corpus.collect()
                   for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "") if len(w) >= 7)
    assert dict(map(tuple, spelling_variants.word_counts(corpus, "text").collect())) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id string, text string")
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs, "text")).count() == 0
