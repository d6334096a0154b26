"""Token counts against the tokenizer library itself."""

import os
import random

import pyarrow as pa
import pytest

from reviewlens.llm import token_counts
from reviewlens.llm.arrow_text import text_bytes


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_path)


def odd_texts(library, n):
    """Made-up texts: characters of many scripts, shuffled pieces, and long runs without a space."""
    rng = random.Random(5)
    letters = "aeihtn \n\t07<>|\u2581\u4e2d\u6587\uff46\u0442\u0435\U0001f642\0é"
    texts = ["", None, " ", "  ", "a", "<s>", "a" * 700, " " * 700 + "x", "the" * 300, "\u4e2d" * 300]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(n)]
    texts += ["".join(library.id_to_piece(rng.randrange(3, 32000)) for _ in range(rng.randint(1, 120))) for _ in range(n)]
    return texts


@pytest.mark.parametrize("stretch,kept", [(1 << 18, 1 << 17), (1000, 50)])
def test_counts_equal_the_library_whatever_is_read_together(model_path, library, monkeypatch, stretch, kept):
    monkeypatch.setattr(token_counts, "STRETCH", stretch)
    monkeypatch.setattr(token_counts, "KEPT_STATES", kept)
    token_counts.transducer.cache_clear()
    with open(model_path, "rb") as file:
        machine = token_counts.transducer(file.read())
    texts = odd_texts(library, 60)
    found = machine.count(*text_bytes(pa.array(texts))).tolist()
    token_counts.transducer.cache_clear()
    assert found == [len(ids) for ids in library.encode([t or "" for t in texts])]


def test_every_row_is_counted(spark, corpus, model_path, library):
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    found = token_counts.token_counts(corpus.withColumn("n_tokens", corpus.score), "doc_id", "text", model_path)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, found.collect())) == sorted(
        (k, len(t.encode()), len(library.encode(t))) for k, t in texts.items())


def test_empty_table_and_null_keys(spark, model_path):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "id string, text string")
    assert sorted(map(tuple, token_counts.token_counts(docs, "id", "text", model_path).collect()), key=str) == [
        ("1", 0, 0), (None, 3, 2), (None, 3, 2)]
    assert token_counts.token_counts(docs.limit(0), "id", "text", model_path).count() == 0
