"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the same columns; the last returns packed pieces. Results are written between stages, so a stopped
run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinlink.llm import benchmark_overlap, exact_duplicates, languages, near_duplicates, packing
from kinlink.sources.staging import stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and those without letters."""
    return languages.keep_identified(docs, *languages.learn(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, keep the longest."""
    return _without(docs, exact_duplicates.same_texts(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word sequences."""
    return _without(docs, near_duplicates.similar_documents(docs).where("doc_id != component_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return _without(docs, benchmark_overlap.benchmark_overlaps(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("languages", keep_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
