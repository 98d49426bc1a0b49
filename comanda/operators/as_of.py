"""Match rows with the version of their key that was valid at their date.

Versions and dates are put on one timeline per key and the last version is
carried forward.  Only the distinct dates of each key take part, however many
rows share them, so a key with a large share of all rows adds no more to the
timeline than one entry a day.  Rows then find their version by key and date,
which spreads a busy key over all its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.dimension import broadcast_if_small
from comanda.operators.session import stored


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, valid_to: str, columns: Sequence[str]
) -> DataFrame:
    """``rows`` with ``columns`` of the version of ``key`` for which valid_from <= at < valid_to.

    Both tables have ``key``; versions of one key must not overlap.  The columns
    are null for rows without key or date and where no version was valid.
    """
    known = versions.select(
        key, F.col(valid_from).alias("__at"), F.struct(F.col(valid_to).alias("__until"), *columns).alias("__version")
    )
    asked = rows.select(key, F.col(at).alias("__at")).where(F.col(key).isNotNull() & F.col("__at").isNotNull()).distinct()
    timeline = known.unionByName(asked, allowMissingColumns=True)
    # A version starts before anything that happens on its first day.
    until_now = Window.partitionBy(key).orderBy("__at", F.col("__version").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valid = (
        timeline.withColumn("__valid", F.last("__version", ignorenulls=True).over(until_now))
        .where(F.col("__version").isNull() & (F.col("__at") < F.col("__valid.__until")))
        .select(key, F.col("__at").alias(at), *[F.col(f"__valid.{c}").alias(c) for c in columns])
    )
    return rows.join(broadcast_if_small(stored(valid, "valid-versions")), [key, at], "left")
