"""Corpus preparation: quality rules, deduplication, source mixing and packing, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.llm import exact_dedup, mixing, packing, quality_rules, simhash
from comanda.llm.bpe import default_vocabulary
from comanda.operators.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule, empty ones included."""
    return quality_rules.good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those that are equal but for white space."""
    return exact_dedup.distinct_documents(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs, mixing.MIX_WEIGHTS, mixing.MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences; one row per piece."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_variant),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each stage's result stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
