"""Named jobs over the corpus tables of a data folder: ``(spark, folder) -> DataFrame``.

Each job applies one operator with its production parameters to a whole table
and returns one compact row per document, page, query or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    byte_repeats, decontamination, jaccard_join, language_id, neighbours, packing, quality, sharding, token_counts,
    warc, word_repeats)
from reviewlens.session import materialize, new_work_dir, read_table

SHARDS = 16
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def mixture_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents to 16 shards of equal row counts that each match the
    corpus's mixture of sources."""
    body = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), "source")
    placed = sharding.interleaved_shards(docs, "doc_id", "source", SHARDS, seed=17)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and report each capture."""
    folder = new_work_dir(spark, "warc")
    warc.write_warc(read_table(spark, base, "pages"), folder, "page_id", "url", "html", "2026-01-01T00:00:00Z")
    records = warc.read_warc(spark, folder, with_payload=False).drop("headers", "payload")
    captures = warc.assemble_captures(materialize(records, "records"))  # the joins read the records several times
    page = r"^<urn:page:(-?\d+):response>$"
    return captures.select(
        F.regexp_extract(F.col("metadata")[0]["fields"], r"(?m)^page: (-?\d+)", 1).cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.regexp_extract("response.refers_to", page, 1).cast("long").alias("refers_to"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 4096 tokens."""
    pieces = packing.token_pieces(
        read_table(spark, base, "documents"), "doc_id", "text", SEQUENCE_TOKENS, END_OF_DOCUMENT,
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.best_fit_packing(pieces, "doc_id", SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count the tokens of every document, and tell which ones exceed a sequence."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_counts.token_counts(read_table(spark, base, "documents"), "doc_id", "text", model)
    return found.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score the quality of every document with a model that learnt from the
    labelled documents outside the held-out third."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = quality.train_quality_model(docs, labels.filter(~quality.held_out("doc_id")), "doc_id", "text", "quality")
    return quality.score_quality(docs, model, "doc_id", "text").select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document with a network that learnt from
    the documents outside the held-out third."""
    docs = read_table(spark, base, "documents")
    model = language_id.train_language_model(docs.filter(~quality.held_out("doc_id")), "doc_id", "text", "lang")
    return language_id.identify_language(docs, model, "doc_id", "text").select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding, against all others."""
    return neighbours.nearest_neighbours(
        read_table(spark, base, "embeddings"), "vec_id", "embedding", "vec_id % 100 = 0", k=10)


def documents_without_repeated_words(spark: SparkSession, base: str) -> DataFrame:
    """Drop runs of 13 words that a document with a smaller id holds already."""
    found = word_repeats.drop_repeated_words(read_table(spark, base, "documents"), "doc_id", "text", k=13)
    return found.select(F.col("_key").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Drop strings of 50 bytes that a document with a smaller id holds already."""
    found = byte_repeats.drop_repeated_bytes(read_table(spark, base, "documents"), "doc_id", "text", width=50)
    return found.select(F.col("_key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90% alike."""
    found = jaccard_join.near_copies(read_table(spark, base, "documents"), "doc_id", "text", n=3, percent=90)
    return found.select(F.col("_key").alias("doc_id"), "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Count the words of every document that stand in a benchmark item."""
    found = decontamination.contamination(
        read_table(spark, base, "documents"), "doc_id", "text", read_table(spark, base, "benchmark"), "item_id", "text")
    return found.select(F.col("_key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
