"""From raw documents to packed training sequences, one stage after another.

Each stage works on all documents that the one before it kept, and is written as Parquet before the next
one starts. The last stage returns the places of the documents' tokens in training sequences.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltraffic.llm.decontamination import drop_contaminated
from celltraffic.llm.near_duplicates import drop_near_duplicates
from celltraffic.llm.packing import pack
from celltraffic.llm.quality_classifier import drop_low_quality, train
from celltraffic.llm.queries import tokenizer_file
from celltraffic.llm.surrogates import replace_personal_data
from celltraffic.llm.work import saved
from celltraffic.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (80 % of five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts and count their characters anew."""
    private = replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))
    return private.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_clean_of_benchmarks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
