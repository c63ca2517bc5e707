"""Prepares a table of documents for training a language model, from raw texts to token ids.

The stages run in order. Each one gets the documents that the stage before it kept, with the
same columns (doc_id, text, lang, source, n_chars); the last one returns token ids. Every stage's
result is written as Parquet below ``spark.checkpoint.dir`` and read again by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import bpe_encode
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import quality_report
from tidemark.llm.repeated_passages import without_repeated_passages
from tidemark.llm.similar_texts import similar_groups
from tidemark.llm.store import stored


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def safely_named(stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply ``stage`` while further columns have names that it can't use itself."""
    others = {c: f"further_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
    return stage(docs.withColumnsRenamed(others)).withColumnsRenamed({new: old for old, new in others.items()})


def sound_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rule and the quality thresholds of their language and source."""
    return safely_named(lambda d: quality_report(d, d.columns).where("kept").select(*d.columns), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near-duplicates."""
    groups = similar_groups(docs, length=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier document holds."""
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return safely_named(lambda d: without_repeated_passages(d).withColumn("n_chars", n_chars).select(*d.columns), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, and those of small sources again as far as the mixture asks for it."""
    return safely_named(lambda d: mix_sources(d, d.columns).select(*d.columns), docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return bpe_encode(docs, decode=True)


STAGES = [
    ("quality rules", sound_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_texts),
    ("source mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
