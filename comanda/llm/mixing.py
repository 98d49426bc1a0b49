"""Mixing of sources to target weights by Sainte-Laguë apportionment.

The mix is a number of equal blocks of words.  They are dealt out to the cells
of the corpus (the shards of every source) by highest quotients, as seats are
to parties, which gives whole quotas that add up exactly.  Each shard then puts
its documents in a seeded order and fills its quota from the start, going round
again where a source is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.rows import ROW, with_row_id
from comanda.operators.numbering import number_rows
from comanda.operators.session import stored

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
MAX_EPOCHS = 2
SPACES = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Append ``target`` to (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` of all words by them.  No target exceeds ``max_epochs`` times its
    source; the excess is shared again among the others until none is above.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(
        ranked.select("source", "source_size", weight.alias("weight")).withColumn(
            "most", F.lit(float(max_epochs)) * F.col("source_size")
        ),
        "sources",
    )
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        # Words per unit of weight; it only rises, so a source once full stays full.
        capped = F.col("most") <= F.col("weight") * level
        row = ranked.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0.0)) / row[2]
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def apportion(cells: DataFrame, seats: int) -> DataFrame:
    """Append ``seats``, whole numbers that sum to ``seats``, in proportion to ``votes``.

    Sainte-Laguë: seats go one by one to the highest of votes / (2 * seats held
    + 1).  Rounding votes per seat gives nearly all of them at once; the few
    left over or given too often follow the quotients.  Ties go by ``cell``.
    """
    total = float(cells.agg(F.sum("votes")).first()[0] or 0)
    if not total or not seats:
        return cells.withColumn("seats", F.lit(0).cast("long"))
    share = F.col("votes") * (seats / total)
    base = stored(cells.withColumn("seats", F.floor(share + 0.5).cast("long")), "seats")
    missing = seats - base.agg(F.sum("seats")).first()[0]
    if not missing:
        return base
    # A cell's part of the correction is at most its part of the votes, and one seat.
    step = F.sequence(F.lit(0), (F.ceil(F.col("votes") * (abs(missing) / total)) + 1).cast("int"))
    held = F.col("seats") + F.col("step") if missing > 0 else F.col("seats") - F.col("step") - 1
    quotients = (
        base.where("votes > 0").select("cell", "votes", "seats", F.explode(step).alias("step"))
        .withColumn("quotient", F.col("votes") / (2 * held + 1)).where(held >= 0)
    )
    order = F.desc("quotient") if missing > 0 else F.asc("quotient")
    changed = (
        quotients.orderBy(order, "cell").limit(abs(missing))
        .groupBy("cell").agg(F.count(F.lit(1)).alias("change"))
    )
    change = F.coalesce("change", F.lit(0)) * (1 if missing > 0 else -1)
    return base.join(changed, "cell", "left").withColumn("seats", F.col("seats") + change).drop("change")


def mix(
    docs: DataFrame, weights: Sequence[float], share: float, source: str = "source", text: str = "text",
    key: str = "doc_id", seed: int = 7, max_epochs: int = MAX_EPOCHS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """``__row``, ``size``, ``source_size``, ``target`` and ``taken`` (words of the mix) of every row.

    Null texts have size 0 and are never taken; null is a source like any
    other; repeated rows are documents of their own.  No document is taken more
    than ``max_epochs`` times.  ``docs`` must be a table scan.  A document's place
    follows from its key and text alone, so reruns with the same seed agree,
    however the table is cut; only rows equal in both may swap places.
    """
    rows = stored(
        with_row_id(docs.select(F.col(source).alias("source"), F.col(text).alias("__text"), F.col(key).alias("__key")))
        .select(
            ROW, "source", word_count("__text").alias("size"),
            F.xxhash64(F.lit(seed), "__key", "__text").alias("order"), F.xxhash64(F.lit(seed + 1), "__key", "__text").alias("draw"),
        ),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_epochs), "targets")

    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    same_source = rows["source"].eqNullSafe(targets["source"])
    placed = rows.join(targets, same_source).select(
        ROW, "size", targets["source"], "source_size", "target",
        "order", "draw", F.pmod("draw", shards).alias("shard"),
    ).withColumn("cell", F.struct("source", "shard"))
    cells = placed.groupBy("cell", "source_size", "target").agg(F.sum("size").alias("words")).select(
        "cell", "words", (F.col("target") * F.col("words") / F.greatest("source_size", F.lit(1))).alias("votes")
    )
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    quotas = apportion(stored(cells, "cells"), round(total / block_words)).select(
        F.col("cell").alias("of"), "words",
        F.least(F.col("seats") * block_words, F.col("words") * max_epochs).alias("quota"),
    )
    before = Window.partitionBy("cell").orderBy("order", "draw", ROW).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    taken = sum(
        F.greatest(F.lit(0), F.least("size", F.col("quota") - F.col("start") - epoch * F.col("words")))
        for epoch in range(max_epochs)
    )
    same_cell = F.col("cell").eqNullSafe(F.col("of"))
    return (
        placed.withColumn("start", start).join(quotas, same_cell)
        .select(ROW, "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float, **options) -> DataFrame:
    """The documents of the mix, with their own columns; one taken twice appears twice.

    A document that a quota ends in is in the mix if at least half of it was taken.
    """
    taken = mix(docs, weights, share, **options).where("size > 0").select(
        ROW, F.round(F.col("taken") / F.col("size")).cast("int").alias("__times")
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("__times"))).alias("__time")
    return with_row_id(docs).join(taken.where("__times > 0"), ROW).select(*[F.col(f"`{c}`") for c in docs.columns], copies).drop("__time")


#: Weights of the corpus mix, dealt to the sources in turn, and its size as a share of the corpus.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the corpus mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = with_row_id(docs.select("doc_id"))
    return ids.join(mix(docs, MIX_WEIGHTS, MIX_SHARE), ROW).drop(ROW)
