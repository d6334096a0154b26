"""Token counts of whole texts from a compiled finite-state tokenizer.

A pair-merging tokenizer splits a text in one way only, and where a prefix of
the text ends, the last token of that prefix is the one piece that ends there
and may follow the last token before it. What is still open then depends on
the few last characters. So the tokenizer is a deterministic transducer over
bytes: ``TokenTransducer`` compiles the states and transitions that texts
need and notes on each transition by how much it changes the number of tokens.

Texts are cut into short chunks which all advance together, a byte at a time.
Each chunk yields a map from entering states to leaving states and counts, for
those entering states that the chunk before it can leave in. The maps of a
text's chunks are then composed by a parallel prefix scan.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import text_bytes

CHUNK = 128  # bytes of a text that one lane reads
STRETCH = 1 << 18  # bytes read together; bounds the states that one pass can add
KEPT_STATES = 1 << 17  # a table above this size is dropped before the next stretch
SPACE = "▁"  # stands for a space in the pieces
BIAS = 128  # added to a change of the count, so that it fits a byte
NOTHING_OPEN = (("", 0, 0),)  # the place before a text and after a character that no piece holds
START = 1  # the state before any text; 0 marks a transition not compiled yet


def token_counts(docs: DataFrame, key: str, text: str, model_path: str) -> DataFrame:
    """``key``, ``n_bytes`` (of UTF-8) and ``n_tokens`` of every text.

    The counts are those of the SentencePiece BPE model in ``model_path``,
    without begin and end tokens. A null text counts as empty, which has no
    tokens; equal and null keys are kept row by row, and other columns are
    ignored. The driver reads the model file and ships it to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            tokens = transducer(model.value).count(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(tokens)], names=[key, "n_bytes", "n_tokens"])

    return docs.select(key, F.col(text).cast("string").alias("_text")).mapInArrow(
        count, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")


@lru_cache(maxsize=1)
def transducer(model: bytes) -> TokenTransducer:
    """The transducer of this worker process, which keeps its states from task to task."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(source.get_piece_size())
              if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
    return TokenTransducer({source.id_to_piece(i): source.get_score(i) for i in normal})


def character_starts(data: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """The places moved back to where their UTF-8 characters begin."""
    places = np.array(places)
    for _ in range(3):
        places -= (places < len(data)) & (data[np.minimum(places, len(data) - 1)] >> 6 == 2)
    return places


class TokenTransducer:
    """Counts tokens for a vocabulary of pieces with their merge scores.

    The model puts one space before each text, keeps all others, and spells
    characters outside the vocabulary in bytes, one token each.

    A state is the longest end of the text that a longer piece may begin with,
    and for each place in it where such a piece may begin, how many tokens end
    before it and what the last of them hinders. A token hinders a piece when
    the tokenizer would first merge an end of the one with a begin of the other,
    so only the begins that it would merge with are noted, with their scores.
    Tokens that hinder the same pieces lead to the same state.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.begins = {piece[:i] for piece in pieces for i in range(len(piece))}
        self.characters = set("".join(pieces))
        self.partners: dict[str, list[tuple[float, str]]] = {}  # by end: the begins that it merges with
        for piece, score in pieces.items():
            for i in range(1, len(piece)):
                self.partners.setdefault(piece[:i], []).append((score, piece[i:]))
        for found in self.partners.values():
            found.sort()
        self.by_letter: dict[str, dict[str, list]] = {}
        self.edges: dict[str, tuple | None] = {}
        self.clear()

    def clear(self, kept: int = START) -> int:
        """Forget all states but the first and ``kept``, and return the latter's new number."""
        if kept != START:
            place, partial = self.states[kept]
            place = [(text, before, self.hindrances[hindrance]) for text, before, hindrance in place]
        self.table = np.zeros((KEPT_STATES + STRETCH + 16) * 256, np.int32)  # memory is used as rows fill
        self.states: list[tuple] = [(), ()]
        self.numbers: dict[tuple, int] = {}
        self.hindrances: list[tuple] = [()]  # equal ones are numbered once, so that states compare fast
        self.hindrance_numbers: dict[tuple, int] = {(): 0}
        self.after_token: dict[str, int] = {}
        self.narrowed: dict[tuple[int, str], int] = {}
        start, self.first_tokens = self.read(NOTHING_OPEN, SPACE)
        self.number((start, b""))
        if kept == START:
            return START
        return self.number((tuple((text, before, self.hindrance(merges)) for text, before, merges in place), partial))

    def number(self, state: tuple) -> int:
        """The row of a state, which is a place in the text and the bytes of an unfinished character."""
        if state not in self.numbers:
            if self.numbers:
                self.states.append(state)
            else:
                self.states[START] = state
            self.numbers[state] = len(self.states) - 1
        return self.numbers[state]

    def merges(self, piece: str) -> tuple | None:
        """The symbols that begin and end ``piece`` while the tokenizer merges its
        characters, each with the score of the merge that takes it up. None for
        a piece that the tokenizer never builds."""
        if piece not in self.edges:
            symbols, first, last, previous = list(piece), {}, {}, np.inf
            while len(symbols) > 1:
                joined = [self.pieces.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
                best = max(joined)
                if best == -np.inf:
                    break
                if best > previous:
                    raise ValueError(f"the merges of {piece!r} are not in order of their scores")
                at, previous = joined.index(best), best
                if at == 0:
                    first[symbols[0]] = best
                if at == len(symbols) - 2:
                    last[symbols[-1]] = best
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            whole = {piece: -np.inf}
            self.edges[piece] = (first | whole, last | whole) if len(symbols) == 1 else None
        return self.edges[piece]

    def hindrance(self, merges: list[tuple]) -> int:
        """The number of a hindrance."""
        key = tuple(merges)
        if key not in self.hindrance_numbers:
            self.hindrance_numbers[key] = len(self.hindrances)
            self.hindrances.append(key)
        return self.hindrance_numbers[key]

    def hinders(self, token: str) -> int:
        """The ends of ``token`` that would merge with what follows before
        ``token`` is complete, each with the lowest score of such a merge."""
        if token not in self.after_token:
            found = []
            for end, taken in self.merges(token)[1].items():
                partners = self.partners.get(end, [])
                at = bisect_right(partners, taken, key=itemgetter(0))
                if at < len(partners):
                    found.append((partners[at][0], end))  # the other way round than begins, never equal to them
            self.after_token[token] = self.hindrance(found)
        return self.after_token[token]

    def narrow(self, hindrance: int, text: str) -> int:
        """The begins of pieces from ``text`` on that merge first with the token
        before, and the scores. Until the first character is known, a hindrance
        lists the token's ends instead."""
        if hindrance and (hindrance, text) not in self.narrowed:
            merges = self.hindrances[hindrance]
            if len(text) == 1:
                merged: dict[str, float] = {}
                for lowest, end in merges:
                    for begin, score in self.starting(end, text):
                        if score >= lowest:
                            merged[begin] = max(score, merged.get(begin, -np.inf))
                found = sorted(merged.items())
            else:
                found = [pair for pair in merges if pair[0].startswith(text) or text.startswith(pair[0])]
            self.narrowed[hindrance, text] = self.hindrance(found)
        return self.narrowed[hindrance, text] if hindrance else 0

    def starting(self, end: str, letter: str) -> list[tuple[str, float]]:
        """The begins with this first letter that ``end`` merges with."""
        if end not in self.by_letter:
            parts = self.by_letter[end] = {}
            for score, begin in self.partners[end]:
                parts.setdefault(begin[0], []).append((begin, score))
        return self.by_letter[end].get(letter, [])

    def fits(self, piece: str, hindrance: int) -> bool:
        """Whether ``piece`` is the next token after one with this hindrance."""
        edges = self.merges(piece) if piece in self.pieces else None
        if edges is None:
            return False
        return not any(score >= edges[0].get(begin, np.inf) for begin, score in self.hindrances[hindrance])

    def read(self, place: tuple, character: str) -> tuple[tuple, int]:
        """The place after one more character, and the change of the count.

        A place is a tuple of open begins, the longest first: the text since
        there, the tokens before it less those of the whole text, and what the
        last of them hinders."""
        if character not in self.characters:
            return NOTHING_OPEN, len(character.encode())
        longer = [(text + character, before, self.narrow(hindrance, text + character)) for text, before, hindrance in place]
        piece, change = next((text, before + 1) for text, before, hindrance in longer if self.fits(text, hindrance))
        still = [(text, before - change, hindrance) for text, before, hindrance in longer if text in self.begins]
        return (*still, ("", 0, self.hinders(piece))), change

    def compile(self, entry: int) -> None:
        """Fill the transition ``entry``, which is a state's row and a byte."""
        place, partial = self.states[entry >> 8]
        partial += bytes([entry & 255])
        size = 1 if partial[0] < 0xC0 else 2 if partial[0] < 0xE0 else 3 if partial[0] < 0xF0 else 4
        change = 0
        if len(partial) == size:
            character = partial.decode()
            place, change = self.read(place, SPACE if character == " " else character)
            partial = b""
        self.table[entry] = self.number((place, partial)) << 8 | change + BIAS

    def step(self, states: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more byte each, and the changes of the counts."""
        entries = states << 8 | read
        found = self.table[entries]
        if not found.all():
            for entry in np.unique(entries[found == 0]).tolist():
                self.compile(entry)
            found = self.table[entries]
        return found >> 8, (found & 255) - BIAS

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text ``data[offsets[i]:offsets[i + 1]]``."""
        totals = np.where(np.diff(offsets) > 0, self.first_tokens, 0).astype(np.int64)
        state = START
        end = int(offsets[0])
        while end < offsets[-1]:
            if len(self.states) > KEPT_STATES:
                state = self.clear(state)
            begin, end = end, int(character_starts(data, min(end + STRETCH, int(offsets[-1]))))
            first = int(np.searchsorted(offsets, begin, side="right")) - 1
            last = int(np.searchsorted(offsets, end, side="left"))
            bounds = np.unique(np.clip(offsets[first:last + 1], begin, end))  # of the texts that are not empty
            if bounds[0] == offsets[first]:
                state = START
            texts = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            counts, state = self.count_stretch(data, bounds, state)
            totals[texts] += counts
        return totals

    def count_stretch(self, data: np.ndarray, bounds: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Tokens between each two of ``bounds``, the first entered in ``state``
        and the others in START, and the state in which the last is left."""
        starts = np.union1d(bounds[:-1], character_starts(data, np.arange(bounds[0], bounds[-1], CHUNK)))
        ends = np.append(starts[1:], bounds[-1])
        opens = np.isin(starts, bounds[:-1])  # chunks that begin a text
        n = len(starts)
        leave, tokens = self.from_start(data, starts, ends)
        # The chunks' maps: rows of chunk, entering state, leaving state and count.
        chunk, enter = np.arange(n), np.full(n, START)
        known = (chunk << 32) | enter
        new = np.array([state], np.int64) if state != START else np.zeros(0, np.int64)
        while True:
            onward = chunk + 1 < n
            onward[onward] = ~opens[chunk[onward] + 1]
            needed = (chunk[onward] + 1) << 32 | leave[onward]
            new = np.setdiff1d(np.concatenate((new, needed)), known)
            if not len(new):
                break
            left, count = self.from_other(data, starts, ends, new >> 32, new & 0xFFFFFFFF, leave[:n], tokens[:n])
            chunk, enter = np.append(chunk, new >> 32), np.append(enter, new & 0xFFFFFFFF)
            leave, tokens, known = np.append(leave, left), np.append(tokens, count), np.append(known, new)
            new = new[:0]
        # Compose neighbouring maps, then pairs of pairs, and so on.
        order = np.argsort(known)
        place = lambda entries: order[np.searchsorted(known, entries, sorter=order)]
        after = np.full(len(chunk), -1)
        after[onward] = place((chunk[onward] + 1) << 32 | leave[onward])
        while (more := np.flatnonzero(after >= 0)).size:
            then = after[more]
            tokens[more], leave[more], after[more] = tokens[more] + tokens[then], leave[then], after[then]
        entered = np.flatnonzero(opens) << 32 | START
        entered[0] = state
        at = place(entered)
        return tokens[at], int(leave[at[-1]])

    def from_start(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaving states and counts of all chunks when entered in START."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first
        begin, sizes = starts[order], (ends - starts)[order]
        state, count = np.full(len(order), START, np.int32), np.zeros(len(order), np.int64)
        for i in range(int(sizes[0])):
            lanes = int(np.searchsorted(-sizes, -i, side="left"))
            state[:lanes], change = self.step(state[:lanes], data[begin[:lanes] + i])
            count[:lanes] += change
        leave, tokens = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        leave[order], tokens[order] = state, count
        return leave, tokens

    def from_other(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunks: np.ndarray, enter: np.ndarray,
                   known_leave: np.ndarray, known_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaving states and counts of ``chunks`` when entered in ``enter``.
        Each is read beside the same chunk entered in START until both meet,
        mostly at the next space; from there on they are alike."""
        leave, tokens = known_leave[chunks].copy(), known_tokens[chunks].copy()
        lanes, at, stop = np.arange(len(chunks)), starts[chunks], ends[chunks]
        one, other = np.full(len(chunks), START, np.int32), enter.astype(np.int32)
        while len(lanes):
            read = data[at]
            one, known_change = self.step(one, read)
            other, change = self.step(other, read)
            tokens[lanes] += change - known_change
            at = at + 1
            leave[lanes[(at == stop)]] = other[at == stop]
            going = (one != other) & (at < stop)
            lanes, at, stop, one, other = lanes[going], at[going], stop[going], one[going], other[going]
        return leave, tokens
