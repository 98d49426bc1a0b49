"""Exact deduplication by deterministic block naming.

A text is cut into blocks of a fixed size.  Distinct blocks are sorted and get
integers as names; then adjacent names are paired and distinct pairs named the
same way, halving each document's sequence until one integer is left.  Two
texts of equal length have the same last name exactly when they are equal, so
no hash has to be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.rows import ROW, with_row_id
from comanda.operators.session import stored

BLOCK_BYTES = 4096
SPACES = r"[\x20\x09-\x0D]+"


def _named(values: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct values, sorted within their partitions, each with an integer as its name."""
    return (
        values.select(*keys).distinct().sortWithinPartitions(*keys)
        .withColumn("name", F.monotonically_increasing_id())
    )


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """One row per block: ``doc``, ``at`` (its position) and ``block``."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("content") / F.lit(size))).cast("int")
    return texts.select(
        "doc", "content", F.explode(F.sequence(F.lit(0), count - 1)).alias("at")
    ).select("doc", "at", F.substring("content", F.col("at") * size + 1, F.lit(size)).alias("block"))


def _block_names(texts: DataFrame, size: int, digest) -> DataFrame:
    """``doc``, ``at``, ``name`` for every block, equal blocks having equal names.

    Blocks cross the network once, as distinct values.  Their names return to
    the documents through a short digest; where different blocks share a
    digest, those blocks are joined on their bytes instead.
    """
    placed = _blocks(texts, size).withColumn("digest", digest("block"))
    names = stored(_named(placed, ["digest", "block"]).drop("block"), "block-names")
    shared = names.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    places = stored(placed.drop("block"), "block-places")
    named = places.join(names, "digest").select("doc", "at", "name")
    if shared.isEmpty():
        return named
    clashing = placed.join(shared, "digest", "left_semi")
    exact = stored(_named(clashing, ["block"]), "clashing-names")
    # Names below zero cannot meet those of the other blocks.
    return (
        places.join(shared, "digest", "left_anti").join(names, "digest").select("doc", "at", "name")
        .union(clashing.join(exact, "block").select("doc", "at", (-1 - F.col("name")).alias("name")))
    )


def text_identity(
    texts: DataFrame, block_bytes: int = BLOCK_BYTES, digest=F.xxhash64
) -> DataFrame:
    """``doc``, ``blocks`` and ``name`` per row of (``doc``, ``content``), ``doc`` being unique.

    Two rows agree in both ``blocks`` and ``name`` exactly if their contents are equal.
    """
    texts = texts.select("doc", F.col("content").cast("binary").alias("content"))
    names = stored(_block_names(texts, block_bytes, digest), "names")
    several = names.groupBy("doc").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
    several = stored(several, "long-texts")
    single = names.join(several, "doc", "left_anti").select("doc", F.lit(1).cast("long").alias("blocks"), "name")
    names = names.join(several, "doc")
    longest = several.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        odd = F.col("at") % 2 == 1
        pairs = stored(
            names.groupBy("doc", "blocks", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
                F.max(F.when(~odd, F.col("name"))).alias("a"),
                # A last name without a partner is paired with a name that no block has.
                F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-(1 << 62))).alias("b"),
            ),
            "name-pairs",
        )
        named = stored(_named(pairs, ["a", "b"]), "pair-names")
        names = stored(pairs.join(named, ["a", "b"]).select("doc", "blocks", "at", "name"), "names")
        longest = -(-longest // 2)
    return single.union(names.select("doc", "blocks", "name"))


def without_spaces(text: str) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, "")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's duplicate group: ``__row``, ``keep``, ``group_size`` and ``kept``.

    Texts equal but for ASCII white space form a group; null and empty texts
    form one.  The row with the longest original text stays, then the smallest
    key (null last), then the first of repeated rows; ``keep`` is its key.
    ``docs`` must be a table scan.
    """
    rows = with_row_id(docs.select(F.col(key).alias("key"), F.col(text).alias("content")))
    names = text_identity(rows.select(F.col(ROW).alias("doc"), without_spaces("content").alias("content")))
    rank = F.struct(
        -F.coalesce(F.length("content"), F.lit(0)).alias("chars"), F.col("key").isNull().alias("last"), "key", ROW
    )
    members = rows.select(ROW, rank.alias("rank")).join(names, F.col(ROW) == F.col("doc"))
    best = members.groupBy("blocks", "name").agg(
        F.min("rank").alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return members.join(best, ["blocks", "name"]).select(
        ROW, F.col("best.key").alias("keep"), "group_size",
        (F.col(ROW) == F.col(f"best.{ROW}")).alias("kept"),
    )


def distinct_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row that stays of every duplicate group, with its own columns."""
    kept = duplicate_groups(docs, key, text).where("kept").select(ROW)
    return with_row_id(docs).join(kept, ROW, "left_semi").drop(ROW)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the digest of its normalised text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digests = with_row_id(docs).select(ROW, "doc_id", F.sha2(without_spaces("text"), 256).alias("text_sha256"))
    return digests.join(duplicate_groups(docs), ROW).select(
        "doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256"
    )
