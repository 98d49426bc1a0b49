"""Incremental loads into stored tables: append-unseen and merge-latest.

Parquet tables have no ``MERGE``, so both loads are pure DataFrame functions
plus a write:

* ``unseen_rows`` keeps the first landing of each key that the target does not
  hold yet; appending them makes a replayed delivery a no-op.
* ``merge_latest`` keeps the latest landing per key across the stored rows and
  a delivery.  The stored table is partitioned by a hash bucket of the key, so
  a merge reads and rewrites only the buckets the delivery touches (dynamic
  partition overwrite) after storing the merged buckets once in the shared
  checkpoint folder, so the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comanda.operators.current import DELIVERY_ORDER, first_per_key, latest_per_key
from comanda.operators.session import materialize

BUCKET = "key_bucket"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def unseen_rows(
    existing: DataFrame | None, batch: DataFrame, key: str, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """The first landing of every key in ``batch`` that ``existing`` does not hold."""
    first = first_per_key(batch, key, order)
    if existing is None:
        return first
    return first.join(existing.select(key), key, "left_anti").select(*first.columns)


def append_unseen(spark: SparkSession, batch: DataFrame, key: str, target: str) -> int:
    """Append rows whose key is new to ``target``; return how many were appended."""
    existing = read_if_exists(spark, target)
    seen = Observation(f"append_unseen_{key}")
    new = unseen_rows(existing, batch, key).observe(seen, F.count(F.lit(1)).alias("rows"))
    new.write.mode("append").parquet(target)
    return int(seen.get["rows"])


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str,
                 order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """The latest version per key over the stored rows and a delivery."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, key, order)


def with_bucket(df: DataFrame, key: str | Column, buckets: int, name: str = BUCKET) -> DataFrame:
    return df.withColumn(name, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def upsert_latest(spark: SparkSession, batch: DataFrame, key: str, target: str, buckets: int = 64) -> None:
    """Merge a delivery into the bucketed current table at ``target``, rewriting touched buckets only."""
    staged = with_bucket(batch, key, buckets)
    touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]  # at most `buckets` values
    current = read_if_exists(spark, target)
    if current is not None:
        current = current.where(F.col(BUCKET).isin(touched))
    merged = materialize(merge_latest(current, staged, key))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(target)
    )
