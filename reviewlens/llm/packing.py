"""Best-fit packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import slices
from reviewlens.session import new_work_dir

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Sequences that one task fills. Hash groups of this size leave at most about
# one part-filled sequence each, and keep a task's memory small.
GROUP_SEQUENCES = 4096
GROUP_PIECES = 2_000_000  # so that a table of mostly empty texts doesn't fill a task either
MARK = "\0"  # stands between words that are tokenised together
LINE_WORDS = 100
# Text tokenised at once, so that a word is looked up once for all its occurrences there.
SLICE_BYTES = 1 << 20
# Memory for words whose token ids a worker remembers, in each of two
# generations: about 400,000 common words, or fewer long ones.
CACHE_BYTES = 80 << 20
# Punctuation that may close a word. An apostrophe may begin a contraction, and
# ">" ends the tokenizer's special tokens.
ENDINGS = "".join(set(string.punctuation) - set("'>"))


def token_pieces(docs: DataFrame, key: str, text: str, capacity: int, end_id: int,
                 tokenizer_path: str, with_ids: bool = False, cache_bytes: int = CACHE_BYTES,
                 keep_words: bool = True) -> DataFrame:
    """Tokenise ``text`` and cut what exceeds ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``; a null text is an
    empty document, so every row yields at least one piece. Returns one row
    per piece: ``key``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` over the little-endian unsigned
    32-bit ids and, with ``with_ids``, the ids themselves. The tokenizer file
    is read once by the driver and shipped to the tasks. Workers remember words,
    up to ``cache_bytes`` twice. With ``keep_words`` they still do when they turn
    to other work, which saves time; without, each task begins anew and leaves
    the memory to the steps that follow.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (word_ids if keep_words else WordIds)(model.value, cache_bytes)
        for part, _, _ in slices(batches, "_text", SLICE_BYTES):
            ids, offsets = words.encode_all(part.column(1))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lengths = np.diff(offsets)
            counts = -(-lengths // capacity)
            at = np.repeat(np.arange(part.num_rows), counts)
            n = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            bounds = np.append(offsets[at] + n * capacity, len(ids))
            crc = [zlib.crc32(ids[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            columns = [part.column(0).take(pa.array(at)), pa.array(n, pa.int32()), pa.array(n * capacity, pa.int64()),
                       pa.array(np.diff(bounds), pa.int64()), pa.array(crc, pa.int64())]
            names = [key, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(key, F.col(text).cast("string").alias("_text")).mapInArrow(pieces, schema)


@lru_cache(maxsize=1)
def word_ids(model: str, cache_bytes: int) -> WordIds:
    """The tokenizer of this worker process, which keeps the words it knows from one task to the next."""
    return WordIds(model, cache_bytes)


class WordIds:
    """Token ids of texts, word by word.

    The tokenizer never joins characters across a space, so the ids of a text
    are those of its space-separated words in order. Few words make up most of
    a text, so each distinct one is looked up once for many texts, and the ids
    of recent words are remembered.

    Most new words consist of letters alone. The tokenizer keeps such a word in
    one part and only respells its letters, each by itself. They are respelt
    from a table here, so that just the tokenizer's merges are left to do.
    """

    def __init__(self, model: str, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(model)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.spelling = letter_spelling(self.tokenizer)
        self.letters = re.compile(f"[{''.join(filter(str.isalpha, map(chr, self.spelling)))}]+" if self.spelling else "(?!)")
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.cache_bytes = cache_bytes
        self.held = 0  # estimated bytes of the recent words

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` back to back, and where those of each begin, plus the end.
        Null texts have none."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pa.concat_arrays(stems_and_ends(words.dictionary)).dictionary_encode()
        stem_then_end = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        halves = self.look_up(parts.dictionary).take(pa.array(stem_then_end))
        whole = pa.ListArray.from_arrays(pa.array(halves.offsets.to_numpy()[::2]), halves.values)
        found = whole.take(words.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[split.offsets.to_numpy()].astype(np.int64)

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of the distinct ``words``."""
        if self.held > self.cache_bytes:
            self.older, self.recent, self.held = self.recent, {}, 0
        words = words.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            names = [words[i] for i in missing]
            known = {word: self.older[word] for word in names if word in self.older}
            self.recent.update(known)
            self.learn([word for word in names if word not in known])
            self.held += sum(130 + 8 * len(word) for word in names)
            for i, word in zip(missing, names):
                found[i] = self.recent[word]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<u4")))

    def learn(self, words: list[str]) -> None:
        """Tokenise ``words`` and remember their ids."""
        plain: list[str] = []
        other: list[str] = []
        for word in words:
            (plain if self.letters.fullmatch(word) else other).append(word)
        plain.sort(key=str.isascii, reverse=True)  # respelling is fast up to the first other letter
        respelt = " ".join(plain).translate(self.spelling).split(" ")
        self.learn_as(plain, respelt, self.merges, self.spelling.get(ord(MARK), MARK))
        self.learn_as(other, other, self.tokenizer, MARK)

    def learn_as(self, words: list[str], respelt: list[str], tokenizer: Tokenizer, mark: str) -> None:
        """Remember the ids that ``tokenizer`` gives for the ``respelt`` words.
        Many words to a line, with marks between them, cost less than one by one."""
        starts = range(0, len(words), LINE_WORDS)
        lines = [f" {mark} ".join(respelt[i:i + LINE_WORDS]) for i in starts]
        for start, found in zip(starts, tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            line = words[start:start + LINE_WORDS]
            ids = np.array(found.ids, "<u4")
            marks = (np.flatnonzero(ids == self.mark) * 4).tolist()
            if len(marks) == len(line) - 1:
                data = ids.tobytes()
                for word, last, end in zip(line, [-4, *marks], [*marks, len(data)]):
                    self.recent[word] = data[last + 4:end]
            else:  # some word holds the mark itself
                singles = tokenizer.encode_batch_fast(respelt[start:start + LINE_WORDS], add_special_tokens=False)
                for word, single in zip(line, singles):
                    self.recent[word] = np.array(single.ids, "<u4").tobytes()


def letter_spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How ``tokenizer`` respells Latin, Greek and Cyrillic letters, and the
    mark, before it merges them. Empty if it doesn't keep letters in a row together."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def parts(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    found = {letter: parts(letter) for letter in map(chr, range(0x530)) if letter.isalpha()}
    spelling = {letter: respelt[0] for letter, respelt in found.items() if len(respelt) == 1}
    if parts("".join(spelling)) != ["".join(spelling.values())]:
        return {}
    return {ord(letter): respelt for letter, respelt in spelling.items()} | {ord(MARK): "".join(parts(MARK))}


def stems_and_ends(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """``words`` cut before their closing punctuation, where the tokenizer cuts too.

    That holds after an ASCII letter or digit. A stem of ASCII letters alone is
    lower-cased, as the tokenizer does, so that its spellings are encoded once.
    """
    stems = pc.utf8_rtrim(words, characters=ENDINGS)
    stems = pc.if_else(pc.ascii_is_alnum(pc.utf8_slice_codeunits(stems, -1)), stems, words)
    cut = pc.not_equal(stems, words)
    sizes = pc.utf8_length(stems.filter(cut)).to_numpy().tolist()
    ends = [word[size:] for word, size in zip(words.filter(cut).to_numpy(zero_copy_only=False).tolist(), sizes)]
    lower = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems)
    return lower, pc.replace_with_mask(pc.binary_repeat(words, 0), cut, pa.array(ends, words.type))


def best_fit_packing(pieces: DataFrame, key: str, capacity: int) -> DataFrame:
    """Assign pieces of at most ``capacity`` tokens to sequences.

    ``pieces`` has the columns of ``token_pieces``; the result adds
    ``sequence_id`` and ``offset``, the piece's place in its sequence, gapless
    from 0. Pieces are dealt to hash groups that fill about
    ``GROUP_SEQUENCES`` sequences each; a group is packed by best-fit
    decreasing. ``pieces`` is written to the shared folder first, since its
    total length sets the number of groups.
    """
    spark = pieces.sparkSession
    work = new_work_dir(spark, "pieces")
    pieces.write.parquet(work)
    pieces = spark.read.parquet(work)
    tokens, rows = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(1, round(tokens / capacity / GROUP_SEQUENCES), -(-rows // GROUP_PIECES))
    placed = pieces.select(
        F.pmod(F.xxhash64(key, "piece"), F.lit(groups)).alias("_group"), *pieces.columns)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", key, "piece"], ascending=[False, True, True])
        bins, offsets = best_fit_decreasing(group["length"].tolist(), capacity)
        group["sequence_id"] = np.asarray(bins, np.int64) + (group["_group"].to_numpy(np.int64) << 32)
        group["offset"] = np.asarray(offsets, np.int64)
        return group.drop(columns="_group")

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return placed.groupBy("_group").applyInPandas(pack, schema)


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, taken in the given (decreasing) order.

    A segment tree over the possible remaining capacities marks those that
    some open bin has; each item descends it to the tightest bin that still
    takes it, in time logarithmic in ``capacity``.
    """
    size = 1 << capacity.bit_length()
    open_bins: list[list[int]] = [[] for _ in range(size)]
    tree = [0] * (2 * size)  # open bins below each node
    bins, offsets, opened = [], [], 0
    for length in lengths:
        node = size + length
        if not tree[node]:  # climb to the first right-hand neighbour that has bins, then go down to its left-most
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node *= 2
                    if not tree[node]:
                        node += 1
        if node > 1:
            left = node - size
            chosen = open_bins[left].pop()
            _count(tree, node, -1)
        else:
            chosen, left, opened = opened, capacity, opened + 1
        bins.append(chosen)
        offsets.append(capacity - left)
        if left > length:
            open_bins[left - length].append(chosen)
            _count(tree, size + left - length, 1)
    return bins, offsets


def _count(tree: list[int], node: int, change: int) -> None:
    while node:
        tree[node] += change
        node >>= 1
