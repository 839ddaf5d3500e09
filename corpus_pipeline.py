"""Makes training sequences of a corpus: rate, deduplicate, mask secrets, and pack.

run(spark, data_dir) applies the stages to the table documents of a folder.
Each stage works on all that the one before it kept, and is written as Parquet
before the next begins, so a lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolgrid.llm.exact_dedup import drop_exact_duplicates
from schoolgrid.llm.packing import pack_documents
from schoolgrid.llm.quality import score_quality, train_quality_model
from schoolgrid.llm.queries import read, tokenizer_file
from schoolgrid.llm.secrets import mask_secrets
from schoolgrid.llm.simhash import drop_near_duplicates
from schoolgrid.llm.texts import quoted, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rates below 0.5; it learns from the labelled ones among them."""
    model = train_quality_model(docs, read(spark, data_dir, "labels"))
    if not model.trained:  # nothing is known against any document
        return docs
    score = "score"
    while score in docs.columns:
        score += "_"
    return score_quality(docs, model, score=score).where(F.col(quoted(score)) >= 0.5).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest doc_id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose fingerprints differ in up to 4 bits, directly or through others, keep one."""
    return drop_near_duplicates(docs, width=4, most_bits=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in all texts; n_chars follows the new text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; returns the packed sequences."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
