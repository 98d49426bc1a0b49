"""Dense 1..N numbering and ranks over a whole table without a single-task window.

A window with no ``partitionBy`` sends every row to one task.  Instead the rows
are range-partitioned on the ordering (plus a hash tie-breaker, so that even a
key repeated millions of times is split across tasks), sorted within each
partition, tagged with their partition and in-partition position, and
stored once under the shared checkpoint folder so the tagging cannot change
between the passes that read it.  Each partition's starting offset comes from a
tiny per-partition count and is broadcast back; the number of a row is its
partition offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.operators.session import shuffle_partitions, stored

_PART, _POS, _TIE, _OFFSET = "__part", "__pos", "__tie", "__offset"


def _tagged(df: DataFrame, order_by: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    ordering = [*order_by, F.col(_TIE)]
    tagged = (
        df.withColumn(_TIE, tie)
        .repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # As a compressed table: a checkpoint writes every row in full, many times its size.
    return stored(tagged, "numbered")


def _number(
    df: DataFrame, order_by: Sequence[Column], name: str, partitions: int | None
) -> tuple[DataFrame, int]:
    cols = df.columns
    tagged = _tagged(df, order_by, partitions)
    # One count per non-empty partition: at most the partition count, so it is collected.
    counts = sorted(tuple(r) for r in tagged.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    spark = df.sparkSession
    table = spark.createDataFrame(offsets, f"{_PART} int, {_OFFSET} long")
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = (
        tagged.join(F.broadcast(table), _PART)
        .withColumn(name, F.col(_OFFSET) + local + F.lit(1))
        .select(name, *cols)
    )
    return numbered, running


def number_rows(
    df: DataFrame, order_by: Sequence[Column], name: str, *, partitions: int | None = None
) -> DataFrame:
    """Append ``name`` = 1..N following ``order_by``; rows equal in it get consecutive numbers."""
    return _number(df, order_by, name, partitions)[0]


def ntile_rows(
    df: DataFrame, buckets: int, order_by: Sequence[Column], name: str, *, partitions: int | None = None
) -> DataFrame:
    """Append ``name`` = NTILE(buckets) over the whole table, earlier buckets larger.

    Positions come from the dense numbering; with N rows, q = N div b and
    r = N mod b, the first r buckets hold q + 1 rows and the rest q.
    """
    cols = df.columns
    numbered, total = _number(df, order_by, "__n", partitions)
    q, r = divmod(total, buckets)
    big = r * (q + 1)
    pos = F.col("__n")
    bucket = (
        F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1)
        .otherwise(F.lit(r) + F.floor((pos - big - 1) / F.lit(max(q, 1))) + 1)
        .cast("int")
    )
    return numbered.withColumn(name, bucket).select(*cols, name)


def percent_rank_rows(
    df: DataFrame, column: str, name: str, *, partitions: int | None = None
) -> DataFrame:
    """Append ``name`` = PERCENT_RANK() over ``column`` ascending, NULLs first, over the whole table.

    With N rows, a row's rank is the smallest dense position among the rows
    holding its value (NULLs equal one another), and its percent rank is
    (rank - 1) / (N - 1), or 0 when N is 1.  The smallest positions come from a
    grouped ``min``, combined on the map side so a value held by a third of the
    rows is never sent whole to one task, and are joined back on the value.
    """
    cols = df.columns
    numbered, total = _number(df, [F.col(column).asc_nulls_first()], "__n", partitions)
    first = numbered.groupBy(F.col(column).alias("__value")).agg(F.min("__n").alias("__rank"))
    joined = numbered.join(first, numbered[column].eqNullSafe(first["__value"]), "left")
    ratio = (
        (F.col("__rank") - 1).cast("double") / F.lit(float(total - 1))
        if total > 1 else F.lit(0.0)
    )
    return joined.select(*cols, ratio.alias(name))
