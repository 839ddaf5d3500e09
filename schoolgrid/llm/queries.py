"""The operators of this package applied to whole tables, as functions of (spark, data_dir).

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolgrid.llm.chat import repair_chats
from schoolgrid.llm.exact_dedup import exact_duplicates
from schoolgrid.llm.fill_middle import fill_in_middle, restored
from schoolgrid.llm.filter_audit import audit_filters, failed_filters
from schoolgrid.llm.language import identify_languages, train_language_model
from schoolgrid.llm.packing import pack_documents
from schoolgrid.llm.pieces import decode_pieces, encode_pieces
from schoolgrid.llm.quality import score_quality, train_quality_model
from schoolgrid.llm.secrets import find_secrets, span_list
from schoolgrid.llm.simhash import near_duplicates
from schoolgrid.llm.url_filter import judge_urls
from schoolgrid.llm.vector_search import exact_top_k
from schoolgrid.llm.vectors import near_duplicate_vectors

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered turn by turn as chat training text."""
    return repair_chats(read(spark, data_dir, "conversations"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 tokens; one row per piece, without the ids themselves."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048).drop("ids")


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding, its number of links at cosine 0.93 or more within its label, and its group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), 0.93)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """An allow or block verdict for the url of every page."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two of three folds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train_quality_model(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    named = F.filter("spans", lambda s: s["kind"] != "entropy")
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(named), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by shingles of 4 words and 4 differing bits."""
    return near_duplicates(read(spark, data_dir, "documents"), width=4, most_bits=4)


def name_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def cut_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for fill-in-the-middle training, and of the text rebuilt from it."""
    cut = fill_in_middle(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def compare_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each source, in every order of the filters."""
    return audit_filters(failed_filters(read(spark, data_dir, "documents")), read(spark, data_dir, "labels"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return exact_top_k(read(spark, data_dir, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), 20)
