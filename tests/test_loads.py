"""Replay safety of the incremental loads and type-2 history."""

import datetime as dt
import os

from pyspark.sql import functions as F

from comanda.plans import history, loads
from comanda.sources.sheets import ORDERS, STAFF, read_sheet_table


def deliveries(sheet):
    keys = sorted((r.loaded_at, r.src_file) for r in sheet.select("loaded_at", "src_file").distinct().collect())
    return keys


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_append_unseen_is_a_no_op_on_replay(spark, small_dir, scratch):
    sheet = read_sheet_table(spark, small_dir, ORDERS)
    target = os.path.join(scratch, "orders")
    batches = deliveries(sheet)
    thirds = [batches[: len(batches) // 3], batches[len(batches) // 3:]]
    appended = []
    for group in thirds:
        cond = F.struct("loaded_at", "src_file").isin([F.struct(F.lit(a), F.lit(b)) for a, b in group])
        appended.append(loads.load_orders_into(spark, sheet.where(cond), target))
    assert loads.load_orders_into(spark, sheet, target) == 0
    stored = spark.read.parquet(target)
    assert stored.count() == sum(appended)
    direct = loads.idempotent_order_load(spark, small_dir)
    assert stored.columns == direct.columns
    assert as_set(stored) == as_set(direct)


def test_upsert_in_batches_equals_the_direct_result(spark, small_dir, scratch):
    sheet = read_sheet_table(spark, small_dir, ORDERS)
    target = os.path.join(scratch, "current")
    batches = deliveries(sheet)
    half = len(batches) // 2
    for group in (batches[:half], batches[half:], batches[half:]):
        cond = F.struct("loaded_at", "src_file").isin([F.struct(F.lit(a), F.lit(b)) for a, b in group])
        loads.upsert_orders_into(spark, sheet.where(cond), target, buckets=8)
    stored = spark.read.parquet(target).drop("key_bucket")
    direct = loads.upsert_orders_latest(spark, small_dir)
    assert as_set(stored, direct.columns) == as_set(direct)


def test_snapshots_applied_one_by_one_match_the_batch_history(spark, medium_dir):
    snaps = history.staff_snapshots(read_sheet_table(spark, medium_dir, STAFF))
    days = sorted(r.snapshot_date for r in snaps.select("snapshot_date").distinct().collect())
    hist = None
    for day in days:
        hist = history.apply_employee_snapshot(hist, snaps.where(F.col("snapshot_date") == day), day).checkpoint(eager=True)
    batch = history.scd2_employee_history(spark, medium_dir)
    assert as_set(hist) == as_set(batch)
    for day in (days[-1], days[0]):
        again = history.apply_employee_snapshot(hist, snaps.where(F.col("snapshot_date") == day), day)
        assert as_set(again) == as_set(batch)
    # Versions of one employee never overlap.
    v = batch.alias("a").join(batch.alias("b"), "employee_id").where(
        (F.col("a.employee_key") < F.col("b.employee_key"))
        & (F.col("a.valid_from") < F.col("b.valid_to")) & (F.col("b.valid_from") < F.col("a.valid_to")))
    assert v.count() == 0
    assert batch.where(F.col("valid_to") == dt.date(9999, 12, 31)).count() == \
        batch.select("employee_id").distinct().count()
