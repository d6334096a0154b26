"""Models on held-out rows, and shards, archives, packing and neighbours
against their definitions."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa

from reviewlens.llm import language_id, neighbours, packing, quality, queries, sharding, warc


def test_quality_model_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    found = [r for r in queries.quality_scores(spark, base).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in found]) > 0.95


def test_quality_of_odd_texts(spark, corpus):
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, None)], "doc_id long, quality int")
    model = quality.train_quality_model(corpus, labels, "doc_id", "text", "quality")
    scores = quality.score_quality(corpus, model, "doc_id", "text").collect()
    assert len(scores) == corpus.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality.keep_good(corpus, model, "text", least=0.0).collect() == corpus.collect()
    unlabelled = quality.train_quality_model(corpus, labels.limit(0), "doc_id", "text", "quality")
    assert {r.score for r in quality.score_quality(corpus, unlabelled, "doc_id", "text").collect()} == {0.5}


def test_language_network(spark):
    """Made-up languages that differ in their letters."""
    rng = np.random.default_rng(1)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30))
    rows = [(i, text("abcdeé" if i % 2 else "uvwxyü"), "aa" if i % 2 else "uu") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, "aa"), (61, "12 34", None), (62, "", None)], "id long, text string, lang string")
    model = language_id.train_language_model(docs.filter("id < 40"), "id", "text", "lang")
    found = {r.id: r for r in language_id.identify_language(docs, model, "id", "text").collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[40:]]) > 0.95
    assert {found[i].lang_pred for i in (60, 61, 62)} == {"und"}


def test_shards_match_the_mixture(spark, corpus):
    placed = sharding.interleaved_shards(corpus.select("doc_id", "source"), "doc_id", "source", 4, seed=1).toPandas()
    assert sorted(placed["doc_id"]) == sorted(r.doc_id for r in corpus.collect())
    sizes = placed.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    mix = placed.fillna("none").groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mix.max(axis=1) - mix.min(axis=1)).max() <= 2
    assert sharding.interleaved_shards(corpus.limit(0).select("doc_id", "source"), "doc_id", "source", 4).count() == 0


def test_archive_round_trip(spark, tmp_path):
    """Payloads that look like records, repeat, or are missing come back."""
    pages = [(1, "http://a.example/", "WARC/1.1\r\nContent-Length: 5\r\n\r\nfake\r\n\r\n"), (2, None, None), (3, "http://b.example/x", ""),
             (4, "http://a.example/\n", "é same"), (5, "x", "é same"), (6, "x", "é same")]
    df = spark.createDataFrame(pages, "id long, url string, html string")
    warc.write_warc(df, str(tmp_path / "w"), "id", "url", "html", "2026-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_warc(spark, str(tmp_path / "w"))).collect()
    found = {int(c.metadata[0].fields.split()[1]): c for c in captures}
    assert sorted(found) == [1, 2, 3, 4, 5, 6] and all(c.request is not None for c in captures)
    for key, _, html in pages:
        body, r = (html or "").encode(), found[key].response
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.record_type == ("revisit" if key in (2, 4, 5) else "response")
        assert r.payload is None if key in (2, 4, 5) else bytes(r.payload) == body


def test_packing_keeps_every_token(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.token_pieces(corpus, "doc_id", "text", 64, 1, path, with_ids=True)
    placed = packing.best_fit_packing(pieces, "doc_id", 64).toPandas()
    for row in corpus.collect():
        own = placed[placed["doc_id"] == row.doc_id].sort_values("piece")
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert [i for part in own["ids"] for i in part] == ids
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own["ids"]]
    ordered = placed.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == filled.cumsum() - ordered["length"]).all() and filled.sum().max() <= 64
    assert filled.ngroups <= 1.05 * placed["length"].sum() / 64 + 1


def test_many_empty_texts_fill_several_packing_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    pieces = spark.range(950).selectExpr("id doc_id", "0 piece", "0L start", "1L length", "0L ids_crc32")
    placed = packing.best_fit_packing(pieces, "doc_id", 64).toPandas()
    assert sorted(placed["doc_id"]) == list(range(950)) and placed.groupby("sequence_id")["length"].sum().max() <= 64
    assert (placed["sequence_id"] // (1 << 32)).nunique() == 10


def test_word_by_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    words, whole = packing.WordIds(model, cache_bytes=2000), Tokenizer.from_str(model)
    # Made up for the test: contractions, combining marks, special tokens and closing punctuation.
    parts = ["Word", "don't", "'LL", "\u0130.", "e\u0301,", "=\u0338", "<|endoftext|>", "<|ENDOFTEXT|>", '"', ".", "!?", "9", " ", "\n", "\u00a0", ">"]
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert words.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_of_letters_need_only_the_merges():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    words, whole = packing.WordIds(model), Tokenizer.from_str(model)

    class Recorder:
        """Notes what is left to the whole tokenizer."""
        seen: list[str] = []

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return whole.encode_batch_fast(texts, **options)

    words.tokenizer = Recorder()
    # Made up for the test: words of Latin, Greek and Cyrillic letters, and some that hold more than letters.
    letters = ["Stra\u00dfe", "\u00c9t\u00e9", "plain", "\u039f\u0394\u039f\u03a3", "\u041c\u0438\u0440", "\u01c4a\u0149"]
    other = ["a\0b", "\0", "caf\u0065\u0301", "\u0130x", "\uac00\u11a8", "x1y", "it's"]
    for text in [" ".join(letters), " ".join(letters + other), "\0 \0"]:
        assert words.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
    handed_over = " ".join(Recorder.seen)
    assert "it's" in handed_over and not any(word in handed_over for word in letters)


def test_ids_of_many_texts_at_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordIds(file.read(), cache_bytes=2000)
    texts = ["skipped", "One two.", None, "", "two\none, one", "  ", "three"]
    ids, offsets = words.encode_all(pa.array(texts)[1:])
    assert [ids[i:j].tobytes() for i, j in zip(offsets[:-1], offsets[1:])] == [words.encode(text or "") for text in texts[1:]]


def test_best_fit_takes_the_tightest_bin():
    lengths, capacity = [7, 6, 5, 4, 3, 3, 2], 10
    bins, offsets = packing.best_fit_decreasing(lengths, capacity)
    left, expected = [], []
    for n in lengths:
        fits = [(room, i) for i, room in enumerate(left) if room >= n]
        i = min(fits)[1] if fits else len(left)
        if not fits:
            left.append(capacity)
        expected.append((i, capacity - left[i]))
        left[i] -= n
    assert list(zip(bins, offsets)) == expected


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 40))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 40), (902, [float("nan")] * 40), (903, [1.0]), (904, [None] * 40)]
    df = spark.createDataFrame(rows + odd, "id long, v array<double>")
    found = neighbours.nearest_neighbours(df, "id", "v", "id % 100 = 0", k=5, recall=1.0).toPandas()
    right = 0
    for i in range(0, 900, 100):
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        distance[i] = np.inf
        own = found[found["query_id"] == i].sort_values("rank")
        assert np.allclose(own["score"], distance[own["id"]])
        right += len(set(own["id"]) & set(np.argsort(distance)[:5]))
    assert right >= 0.9 * 45


def test_neighbour_job_finds_nine_of_ten(spark):
    """The job at its own settings against all distances."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = neighbours.usable_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id", "embedding").orderBy("vec_id").collect()
    keys, x = np.array([r.vec_id for r in rows]), np.array([r._v for r in rows])
    found = queries.embedding_neighbours(spark, base).toPandas()
    right = total = 0
    for at in np.flatnonzero(keys % 100 == 0):
        distance = np.sqrt(((x - x[at]) ** 2).sum(1))
        distance[at] = np.inf
        nearest = keys[np.argsort(distance, kind="stable")[:10]]
        right += len(set(nearest) & set(found[found["query_id"] == keys[at]]["vec_id"]))
        total += len(nearest)
    assert total and right >= 0.9 * total


def test_neighbours_among_equal_vectors(spark):
    """Copies of a query are its nearest neighbours, however the rotation rounds."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 40))
    x[::10] = x[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    found = neighbours.nearest_neighbours(df, "id", "v", "id % 100 = 0", k=10, recall=1.0).toPandas()
    for i in (0, 100, 200):
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["id"].tolist() == [j for j in range(0, 300, 10) if j != i][:10]
        assert (own["score"] == 0).all()
