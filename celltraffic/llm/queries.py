"""The text operators as reports over a folder of tables: functions of the session and the folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_bpe import decode_ids, encode_texts
from .decontamination import contamination
from .html_extraction import extract_main_text
from .interpolated_lm import language_model_scores
from .license_scan import scan_licences
from .near_duplicates import near_duplicates
from .packing import pack
from .quality_classifier import quality_scores, train
from .quality_rules import apply_quality_rules
from .surrogates import replace_personal_data
from .token_alignment import align_tokens, with_link_counts


def id_remainder(divisor: int) -> Column:
    """A split of documents that stays the same for ever: the checksum of the id's digits, by ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = id_remainder(3) == 1
    model = train(docs, labels.where(~held_out))
    return quality_scores(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document come from benchmark items, and a digest of which items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules measure in every document, and their verdict."""
    return apply_quality_rules(read_table(spark, root, "documents"))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced, under the key in SURROGATE_KEY or else a new one."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, at 85 % similarity."""
    return near_duplicates(read_table(spark, root, "documents"), min_percent=85)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document holds or names."""
    return scan_licences(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"), tokenizer_file())


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a language model trained on nine tenths of them."""
    return language_model_scores(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and a digest of the text that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are in all of them."""
    aligned = align_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
