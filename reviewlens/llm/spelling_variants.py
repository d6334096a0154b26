"""Spelling variants of frequent words: rare words one letter away from them.

Two words that differ by one inserted, deleted or replaced letter have almost
the same letters. Seen as a binary vector with a place for the first, second,
... occurrence of each letter, their Hamming distance is at most two. The
places are dealt to ``PARTS`` parts, of which at most two differ, so the words
agree on all places of at least one choice of ``PARTS - 2`` parts. They agree
on their first or second half too, as one change can't touch both. Each word
thus gets one exact signature for each choice and half; an equi-join on the
signatures finds all candidates, whose distance is then checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import slices
from reviewlens.llm.hashing import mix, span_hashes
from reviewlens.session import materialize

PARTS = 4
COUNTED_WORDS = 200_000  # distinct words that a task counts before it passes them on


def word_counts(docs: DataFrame, text: str, min_letters: int = 7) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts.

    Words are the longest runs of the letters A to Z, a to z and U+00C0 to
    U+00FF, with A to Z in lower case, of at least ``min_letters``. Null and
    empty texts have none. Each task adds up its words before they are shuffled."""
    pattern = re.compile(r"[a-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for rows, _, _ in slices(batches, "_text"):
            body = "\n".join(t for t in rows.column(0).to_pylist() if t)
            counts.update(pattern.findall(body.encode().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    found = docs.select(F.col(text).cast("string").alias("_text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` once for each signature ``_sign``. Half a word means
    half the letters of the shorter of two words, so that words of an even
    length, which may be the longer one, have two sizes of halves."""
    choices = list(combinations(range(PARTS), PARTS - 2))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column(0)).to_numpy().astype(np.int64)
            letters = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            word = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((letters, word))
            # The place of each letter: the letter itself and how often it came before in the word.
            new = np.concatenate(([True], (np.diff(letters[order]) != 0) | (np.diff(word[order]) != 0)))
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            place = mix((letters[order] << 32 | np.arange(len(order)) - first).astype(np.uint64) + np.uint64(1))
            part = (place % np.uint64(PARTS)).astype(np.int64)
            sums = np.zeros((len(lengths), PARTS), np.uint64)
            np.add.at(sums, (word[order], part), mix(place))
            halves = []
            for longer, chosen in ((0, np.arange(len(lengths))), (1, np.flatnonzero(lengths % 2 == 0))):
                begin, end, half = bounds[chosen], bounds[chosen + 1], (lengths[chosen] - longer) // 2
                halves += [(chosen, span_hashes(letters, begin, begin + half)), (chosen, ~span_hashes(letters, end - half, end))]
            for number, choice in enumerate(choices):
                letters_of_choice = mix(sums[:, choice].sum(axis=1, dtype=np.uint64) + np.uint64(number))
                for chosen, half in halves:
                    sign = pa.array(mix(letters_of_choice[chosen] + half).view(np.int64))
                    yield pa.RecordBatch.from_arrays([sign, *(column.take(pa.array(chosen)) for column in batch.columns)],
                                                     names=["_sign", "word", "n"])

    return words.select("word", "n").mapInArrow(sign, "_sign long, word string, n long")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The word that each word is probably a misspelling of.

    ``words`` has distinct words in ``word`` and their occurrences in ``n``.
    Words are near when they differ by
    exactly one inserted, deleted or replaced letter. Returned per word:

    * ``form``: its near word with the most occurrences (ties: the smallest by
      code points), if that has ``ratio`` times its own or more; else null;
    * ``root``: the end of the chain of forms from the word on, itself if it has none;
    * ``n``; ``n_near``, the number of near words; ``form_n``, the occurrences of ``form``.

    An empty table has an empty result.
    """
    words = materialize(words.select("word", "n"), "words")
    signed = signatures(words)
    near = (signed.alias("a").join(signed.alias("b"), F.expr(
                "a._sign = b._sign and a.word < b.word and levenshtein(a.word, b.word, 1) = 1"))
            .select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n"))
            .distinct())
    both = near.select("word", "n", F.explode(F.array(
        F.struct(F.col("word").alias("of"), F.col("n").alias("of_n"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("of"), F.col("other_n").alias("of_n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )).alias("pair")).select("pair.*")
    best = (both.groupBy(F.col("of").alias("word")).agg(
                F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    is_form = F.col("form_n") >= ratio * F.col("n")
    forms = materialize(
        words.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form_n")).alias("form_n")), "forms")
    roots = chain_ends(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``root`` from each ``word`` to the end of its chain. Each round
    doubles the steps taken; occurrences grow along a chain, so few are needed."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = materialize(links.join(onward, "root", "left"), "chains")
        links = longer.select("word", F.coalesce("_next", "root").alias("root"))
        if longer.filter("_next is not null").isEmpty():
            return links
