"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions, labels every byte
position with language probabilities, and a document's probabilities pool
those of all its positions. State starts afresh at each word, so a word that
occurs many times in a batch of texts is run once and counted as often as it
occurs. Training is plain backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import slices
from reviewlens.llm.hashing import span_hashes, words

HIDDEN = 16
# Bytes that one run of the network reads; longer words are read in pieces.
RUN_BYTES = 24
# Training reads at most this many documents per language and words of each,
# both chosen by hash, the words from anywhere in the text.
TRAINING_DOCUMENTS = 400
TRAINING_WORDS = 60
RUNS_AT_ONCE = 8192
# Text read at once when labelling; more text repeats more of its words.
BATCH_BYTES = 2 << 20


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of each run of bytes; together they cover every word."""
    starts, ends, first = words(data, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pieces = -(-(ends - starts) // RUN_BYTES)
    if len(pieces) and pieces.max() > 1:
        source = np.repeat(np.arange(len(starts)), pieces)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, ends, texts = starts[source] + nth * RUN_BYTES, ends[source], texts[source]
    return starts, np.minimum(ends - starts, RUN_BYTES), texts


def byte_matrix(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, backward: bool = False) -> np.ndarray:
    """Time-major bytes of each run, read from its last byte if ``backward``."""
    steps = np.arange(int(lengths.max()) if len(lengths) else 0)[:, None]
    at = starts + lengths - 1 - steps if backward else starts + steps
    return data[np.clip(at, 0, max(len(data) - 1, 0))].astype(np.int64)


@dataclass
class ByteGru:
    """Parameters; per direction d: input table ``x{d}``, recurrent weights
    ``u{d}`` (update, reset and candidate side by side) and output ``o{d}``."""

    languages: list[str]
    params: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, languages: list[str], seed: int = 7) -> ByteGru:
        rng, h, n = np.random.default_rng(seed), HIDDEN, len(languages)
        shapes = {"x": (256, 3 * h), "u": (h, 3 * h), "o": (h, n)}
        params = {f"{k}{d}": rng.normal(0, 0.3, shape).astype(np.float32) for d in "fb" for k, shape in shapes.items()}
        return cls(languages, params | {"bias": np.zeros(n, np.float32)})

    def states(self, bytes_: np.ndarray, live: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden state after each step; ``live[t]`` runs, the longest first, reach step t."""
        h, table, u = HIDDEN, self.params[f"x{d}"], self.params[f"u{d}"]
        out = np.zeros((len(bytes_), bytes_.shape[1], h), np.float32)
        state = np.zeros((bytes_.shape[1], h), np.float32)
        for t, n in enumerate(live):
            before = state[:n]
            given, carried = table[bytes_[t, :n]], before @ u
            gates = 1 / (1 + np.exp(-(given[:, :2 * h] + carried[:, :2 * h])))
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * carried[:, 2 * h:])
            state = new + update * (before - new)
            out[t, :n] = state
            if keep is not None:
                keep.append((before, update, reset, new, carried[:, 2 * h:]))
        return out

    def positions(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Summed language probabilities over the byte positions of each run."""
        out = np.zeros((len(starts), len(self.languages)), np.float32)
        order = np.argsort(-lengths, kind="stable")
        for part in np.split(order, range(RUNS_AT_ONCE, len(order), RUNS_AT_ONCE)):
            if not len(part):
                continue
            at, size = starts[part], lengths[part]
            live = (size > np.arange(size[0])[:, None]).sum(1)
            forward = self.states(byte_matrix(data, at, size), live, "f") @ self.params["of"]
            backward = self.states(byte_matrix(data, at, size, backward=True), live, "b") @ self.params["ob"]
            run = np.concatenate([np.arange(n) for n in live])
            step = np.repeat(np.arange(len(live)), live)
            p = _softmax(forward[step, run] + backward[size[run] - 1 - step, run] + self.params["bias"])
            for c in range(p.shape[1]):
                out[part, c] = np.bincount(run, p[:, c], len(part))
        return out

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 900, batch: int = 256, rate: float = 0.01,
              seed: int = 7) -> None:
        """Adam on the cross-entropy of every byte position of word-sized runs."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.array([len(t) for t in texts])
        starts, rng = np.cumsum(lengths) - lengths, np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(len(texts), size=batch)
            pick = pick[np.argsort(-lengths[pick], kind="stable")]
            for k, g in self._gradients(data, starts[pick], lengths[pick], labels[pick]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                change = (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                self.params[k] -= np.float32(rate * (1 - 0.9 * step / steps)) * change

    def _gradients(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict:
        live = (lengths > np.arange(lengths[0])[:, None]).sum(1)
        run, step = np.concatenate([np.arange(n) for n in live]), np.repeat(np.arange(len(live)), live)
        back = lengths[run] - 1 - step
        kept: dict[str, list] = {"f": [], "b": []}
        read = {d: byte_matrix(data, starts, lengths, d == "b") for d in "fb"}
        hidden = {d: self.states(read[d], live, d, kept[d]) for d in "fb"}
        seen = {"f": hidden["f"][step, run], "b": hidden["b"][back, run]}
        error = _softmax(seen["f"] @ self.params["of"] + seen["b"] @ self.params["ob"] + self.params["bias"])
        error[np.arange(len(run)), labels[run]] -= 1
        error /= len(run)
        grads = {"bias": error.sum(0), "of": seen["f"].T @ error, "ob": seen["b"].T @ error}
        for d, at in (("f", step), ("b", back)):
            outer = np.zeros_like(hidden[d])
            outer[at, run] = error @ self.params[f"o{d}"].T
            grads |= self._through_time(d, read[d], live, kept[d], outer)
        return grads

    def _through_time(self, d: str, read: np.ndarray, live: np.ndarray, kept: list, outer: np.ndarray) -> dict:
        h, u = HIDDEN, self.params[f"u{d}"]
        table_grad, u_grad = np.zeros_like(self.params[f"x{d}"]), np.zeros_like(u)
        later = np.zeros((read.shape[1], h), np.float32)
        for t in range(len(live) - 1, -1, -1):
            n = live[t]
            before, update, reset, new, candidate = kept[t]
            change = later[:n] + outer[t, :n]
            d_new = change * (1 - update) * (1 - new * new)
            d_update = change * (before - new) * update * (1 - update)
            d_reset = d_new * candidate * reset * (1 - reset)
            given = np.concatenate((d_update, d_reset, d_new), 1)
            carried = np.concatenate((d_update, d_reset, d_new * reset), 1)
            np.add.at(table_grad, read[t, :n], given)
            u_grad += before.T @ carried
            later[:n] = change * update + carried @ u.T
        return {f"x{d}": table_grad, f"u{d}": u_grad}


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_language_model(docs: DataFrame, key: str, text: str, lang: str,
                         documents: int = TRAINING_DOCUMENTS) -> ByteGru:
    """Train on a bounded sample: ``documents`` per language, TRAINING_WORDS
    words of each. Rows without a language or text are ignored."""
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_key"), "_key")
    labelled = (docs.filter(F.col(lang).isNotNull() & (F.length(text) > 0))
                .select(F.col(key).alias("_key"), F.col(lang).alias("_lang")))
    # Only the lowest hashes are ranked, about twice as many as needed, so that
    # a common language doesn't fill one task. There is one count per class.
    counts = labelled.groupBy("_lang").agg(F.count("*").alias("_all"))
    share = F.xxhash64("_key") / F.lit(2.0 ** 64) + 0.5
    chosen = (labelled.join(F.broadcast(counts), "_lang").filter(share * F.col("_all") < 2 * documents).drop("_all")
              .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= documents).drop("_n"))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "_text"):
            starts, sizes, texts = runs(data, offsets)
            order = np.lexsort((np.random.default_rng(len(data)).random(len(starts)), texts))
            nth = np.arange(len(order)) - np.searchsorted(texts, texts)  # place within the text's own shuffled runs
            order = order[nth < TRAINING_WORDS]
            found = [data[starts[i]:starts[i] + sizes[i]].tobytes() for i in order]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(texts[order])), pa.array(found, pa.binary())],
                                             names=["_lang", "_run"])

    found = rows.select("_lang", "_text").mapInArrow(sample, "_lang string, _run binary").toPandas()
    found = found.sort_values(["_lang", "_run"])  # the sample is the same in whatever order tasks end
    languages = sorted(found["_lang"].unique())
    model = ByteGru.new(languages)
    if len(languages) > 1:
        model.train([bytes(r) for r in found["_run"]], pd.Categorical(found["_lang"], languages).codes.astype(np.int64))
    return model


def identify_language(docs: DataFrame, model: ByteGru, key: str, text: str) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every document, from its whole text.

    ``score`` is the mean probability of the predicted language over all byte
    positions. A text that is null or has no letter is ``und`` with score 0,
    as is every text if the model knows no language.
    """
    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "_text", BATCH_BYTES):
            starts, sizes, texts = runs(data, offsets)
            pooled = np.zeros((part.num_rows, len(model.languages)))
            if len(starts):
                _, one, which = np.unique(span_hashes(data, starts, starts + sizes), return_index=True, return_inverse=True)
                summed = model.positions(data, starts[one], sizes[one])
                for c in range(len(model.languages)):
                    pooled[:, c] = np.bincount(texts, summed[which, c], part.num_rows)
            total = pooled.sum(1)
            best = pooled.argmax(1) if pooled.shape[1] else np.zeros(part.num_rows, int)
            score = pooled.max(1) / np.maximum(total, 1e-9) if pooled.shape[1] else np.zeros(part.num_rows)
            names = [model.languages[b] if t > 0 else None for b, t in zip(best, total)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(names, pa.string()), pa.array(score)],
                                             names=[key, "_letters", "_lang", "_score"])

    kind = docs.schema[key].dataType.simpleString()
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = (docs.select(key, letters.alias("_letters"), F.col(text).alias("_text"))
             .mapInArrow(label, f"`{key}` {kind}, _letters boolean, _lang string, _score double"))
    known = F.col("_letters") & F.col("_lang").isNotNull()
    return found.select(key, F.when(known, F.col("_lang")).otherwise("und").alias("lang_pred"),
                        F.when(known, F.least("_score", F.lit(1.0))).otherwise(0.0).alias("score"))
