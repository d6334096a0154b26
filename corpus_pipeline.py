"""From raw documents to packed training sequences.

``run`` applies the stages in order to the ``documents`` table of a data
folder. Each takes the documents that the one before it kept and returns those
that it keeps, in the same columns; the last returns where each piece of each
document stands in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import byte_repeats, decontamination, jaccard_join, packing, quality
from reviewlens.session import new_work_dir, read_table

# Repeated passages go from this many bytes on, about 15 words: long enough to
# leave common turns of phrase alone.
PASSAGE_BYTES = 100
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Packing shares the executors with the other stages, so its tasks know fewer
# words and leave none in memory.
WORD_CACHE = 32 << 20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model, trained on ``labels``, accepts.
    Null and empty texts are scored like any other."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    return quality.keep_good(docs, model, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that are linked by 80%
    equal five-word shingles. Documents without words or without an id stay."""
    groups = jaccard_join.near_copies(docs, "doc_id", "text", n=5, percent=80)
    copies = groups.filter("component_id <> _key").select(F.col("_key").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds already. Documents
    of which nothing but white space is left go; texts that were blank before
    stay as they are."""
    found = byte_repeats.drop_repeated_bytes(docs, "doc_id", "text", PASSAGE_BYTES, carry=[c for c in docs.columns if c != "text"])
    cut = F.col("n_removed") > 0
    new = {"text": F.col("kept_text"),
           "n_chars": F.when(cut, F.length("kept_text").cast("long")).otherwise(F.col("row.n_chars"))}
    return (found.filter(~cut | F.col("kept_text").rlike(r"\S"))
            .select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a ``benchmark`` item,
    or all of a shorter item."""
    found = decontamination.contamination(docs, "doc_id", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    hit = found.filter("n_hit > 0").select(F.col("_key").alias("doc_id"))
    return docs.join(decontamination.stored(hit, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, "doc_id", "text", SEQUENCE_TOKENS, END_OF_DOCUMENT, tokenizer,
                                  cache_bytes=WORD_CACHE, keep_words=False)
    return packing.best_fit_packing(pieces, "doc_id", SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared
    folder and read back, so a failure never repeats an earlier stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
