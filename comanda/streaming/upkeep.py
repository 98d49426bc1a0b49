"""Aggregates over the latest on-time version of every key, kept up to date from a stream.

A row is on time when its business date is known and it landed before the end
of the date plus a lateness bound (in UTC days); other rows are ignored.  Per
key the on-time row with the latest ``(loaded_at, src_file, src_row)`` counts,
so a later version moves an order from one day (or branch) to another.

The state holds one row per key, in buckets by the period (say, the month) of its
date.  New rows must land soon after their date, so however long the history is,
a batch changes few periods.  Each micro-batch (``foreachBatch``):

1. looks up which stored versions its on-time rows may replace, reading only the
   state's keys and groups;
2. merges its rows into the buckets of both; no other bucket is read or rewritten;
3. recomputes the output partitions (days or months) of both from the merged rows
   and overwrites them (dynamic partition overwrite), writing zero rows as
   tombstones for groups that lost every key; readers drop the tombstones;
4. stores the merged state last.

Every step is a deterministic function of the state and the batch and merging
is idempotent, so a micro-batch replayed after a failure gives the same tables:
nothing is lost or counted twice across stops and restarts.  The lateness
bound is what ages data out: a row landing after its date's bound can never
change that date again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.dates import before_day_end, parse_date_text
from comanda.operators.current import latest_per_key
from comanda.operators.incremental import read_if_exists, with_bucket
from comanda.operators.session import materialize
from comanda.sources.sheets import SheetSpec, land_with_source

PERIOD_BUCKET = "period_bucket"


def _buckets_of(df: DataFrame) -> list[int]:
    return [r[0] for r in df.select(PERIOD_BUCKET).distinct().collect()]  # at most `buckets` values


@dataclass(frozen=True)
class KeyedUpkeep:
    """Keeps ``output`` equal to ``aggregate`` over the latest on-time row per key."""

    spec: SheetSpec
    lateness_days: int
    group_columns: tuple[str, ...]
    partition_columns: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame]
    zero: dict
    period: Column
    state_path: str
    output_path: str
    buckets: int = 64

    def on_time(self, sheet_rows: DataFrame) -> DataFrame:
        """Landed rows with a readable date that arrived within the lateness bound."""
        rows = land_with_source(sheet_rows, self.spec).withColumn(
            "business_date", parse_date_text(self.spec.date_column)
        )
        ok = F.col("business_date").isNotNull() & before_day_end(
            "loaded_at", "business_date", self.lateness_days
        )
        return self.derive(rows.where(ok))

    def _partitions_of(self, groups: DataFrame) -> list[tuple]:
        return [tuple(r) for r in groups.select(*self.partition_columns).distinct().collect()]

    def _in_partitions(self, df: DataFrame, partitions: Sequence[tuple]) -> DataFrame:
        if not partitions:
            return df.limit(0)
        if len(self.partition_columns) == 1:
            return df.where(F.col(self.partition_columns[0]).isin([p[0] for p in partitions]))
        keys = F.struct(*self.partition_columns)
        wanted = [F.struct(*[F.lit(v) for v in p]) for p in partitions]
        return df.where(keys.isin(wanted))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of sheet rows (``foreachBatch`` callback)."""
        spark, key = batch.sparkSession, self.spec.key
        rows = materialize(with_bucket(self.on_time(batch), self.period, self.buckets, PERIOD_BUCKET))
        if rows.isEmpty():
            return
        stored = read_if_exists(spark, self.state_path)
        groups, versions = rows.select(PERIOD_BUCKET, *self.group_columns), rows
        if stored is not None:
            stored = stored.where(F.col(key).isNotNull())
            replaced = stored.join(rows.select(key).distinct(), key, "left_semi")
            groups = groups.unionByName(replaced.select(*groups.columns))
        groups = materialize(groups.distinct())
        touched = _buckets_of(groups)
        if stored is not None:
            versions = stored.where(F.col(PERIOD_BUCKET).isin(touched)).unionByName(rows)
        merged = materialize(latest_per_key(versions, key))
        totals = self.aggregate(self._in_partitions(merged, self._partitions_of(groups)))
        out = totals.join(groups.select(*self.group_columns), list(self.group_columns), "full")
        for name, value in self.zero.items():
            out = out.withColumn(name, F.coalesce(name, value))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_columns).parquet(self.output_path))
        # A bucket is only overwritten by rows: one that lost every key gets a row without a key.
        if emptied := set(touched) - set(_buckets_of(merged)):
            no_key = spark.createDataFrame([(b,) for b in emptied], f"{PERIOD_BUCKET} int")
            merged = merged.unionByName(no_key, allowMissingColumns=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PERIOD_BUCKET).parquet(self.state_path))
        del batch_id

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the upkeep over a stream of sheet rows."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self, spark: SparkSession, order_by: Sequence[str | Column] = ()) -> DataFrame:
        """The maintained output without tombstones, partition columns restored to their types."""
        out = spark.read.parquet(self.output_path)
        first = next(iter(self.zero))
        out = out.where(F.col(first) > 0)
        return out.orderBy(*order_by) if order_by else out
