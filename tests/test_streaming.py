"""Streaming jobs over deliveries that arrive as files, with stops and restarts."""

import datetime as dt
import os

from comanda.sources.sheets import land_with_source
from comanda.streaming.landing import land_available
from comanda.streaming.operations import daily_operations_table, daily_operations_upkeep, run_available
from tests.sheets import ORDERS, order, sheet_frame

DAY = dt.datetime(2022, 1, 2, 1, 0)


def deliveries(spark):
    """Three made-up order deliveries: a version moving an order, a late row and repeats."""
    first = sheet_frame(spark, ORDERS, [
        order("A", "2022-01-01", 1, "C", 1, 1, 5, 0, "5.00", "En camino", 5),
        order("B", "2022-01-01", 1, "C", 1, 1, 5, 0, "7.00", "Cancelado", 5),
        order("B", "2022-01-01", 1, "C", 1, 1, 5, 0, "7.00", "Cancelado", 5),
    ], src_file="d1.xlsx", loaded_at=DAY)
    second = sheet_frame(spark, ORDERS, [
        order("A", "2022-01-03", 2, "N", 1, 1, 5, 0, "6.00", "Entregado", 5),
        order("C", "2021-11-01", 1, "C", 1, 1, 5, 0, "9.00", "Entregado", 5),
    ], src_file="d2.xlsx", loaded_at=DAY + dt.timedelta(days=2))
    third = sheet_frame(spark, ORDERS, [
        order("D", "2022-01-04", 1, "C", 1, 1, 5, 0, "3.00", "CANCELADO", 5),
    ], src_file="d3.xlsx", loaded_at=DAY + dt.timedelta(days=3))
    return [first, second, third]


def test_landing_stream_survives_restarts(spark, scratch):
    source, target, ckpt = (os.path.join(scratch, p) for p in ("source", "landed", "ckpt"))
    waves = deliveries(spark)
    for wave in waves:
        wave.write.mode("append").parquet(source)
        landed = land_available(spark, source, waves[0].schema, target, ckpt)
    # A restart with nothing new lands nothing more.
    landed = land_available(spark, source, waves[0].schema, target, ckpt)
    batch = land_with_source(waves[0].unionByName(waves[1]).unionByName(waves[2]), ORDERS)
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_daily_operations_follow_versions_and_drop_late_rows(spark, scratch):
    source, ckpt = os.path.join(scratch, "source"), os.path.join(scratch, "ckpt")
    upkeep = daily_operations_upkeep(os.path.join(scratch, "state"), os.path.join(scratch, "out"),
                                     buckets=4)
    waves = deliveries(spark)
    for wave in waves:
        wave.write.mode("append").parquet(source)
        run_available(spark, upkeep, source, waves[0].schema, ckpt)
    got = {(r.order_date, r.branch_id): (r.order_count, r.revenue, r.cancelled_orders)
           for r in daily_operations_table(spark, os.path.join(scratch, "out")).collect()}
    from decimal import Decimal as D
    assert got == {
        (dt.date(2022, 1, 1), 1): (1, D("7.00"), 1),
        (dt.date(2022, 1, 3), 2): (1, D("6.00"), 0),
        (dt.date(2022, 1, 4), 1): (1, D("3.00"), 1),
    }


def daily_counts(spark, scratch, waves, buckets=64):
    """Replays made-up deliveries one by one; the counts by day, and the state files after each."""
    source, state, out, ckpt = (os.path.join(scratch, p) for p in ("source", "state", "out", "ckpt"))
    upkeep = daily_operations_upkeep(state, out, buckets=buckets)
    files = []
    for wave in waves:
        wave.write.mode("append").parquet(source)
        run_available(spark, upkeep, source, waves[0].schema, ckpt)
        files.append({name for _, _, names in os.walk(state) for name in names if name.endswith(".parquet")})
    rows = daily_operations_table(spark, out).collect()
    return sorted((str(r.order_date), r.branch_id, r.order_count) for r in rows), files


def day_orders(spark, day, loaded, *ids, branch=1):
    rows = [order(i, day, branch, "C", 1, 1, 5, 0, "5.00", "Entregado", 5) for i in ids]
    return sheet_frame(spark, ORDERS, rows, src_file=f"{loaded}.xlsx", loaded_at=dt.datetime.fromisoformat(loaded))


def test_a_delivery_leaves_the_state_of_other_months_alone(spark, scratch):
    january = day_orders(spark, "2022-01-10", "2022-01-11", *[f"J{i}" for i in range(300)])
    may = day_orders(spark, "2022-05-10", "2022-05-11", *[f"M{i}" for i in range(300)])
    counts, (first, second) = daily_counts(spark, scratch, [january, may])
    assert counts == [("2022-01-10", 1, 300), ("2022-05-10", 1, 300)]
    assert first < second


def test_an_order_that_left_its_month_is_not_counted_there_again(spark, scratch):
    waves = [
        day_orders(spark, "2022-01-20", "2022-01-21", "A"),
        day_orders(spark, "2022-02-01", "2022-02-02", "A", branch=None),
        # January holds no order now; a late one comes, and an old version of A delivered again.
        day_orders(spark, "2022-01-20", "2022-02-10", "B"),
        day_orders(spark, "2022-01-20", "2022-01-22", "A", "A"),
    ]
    counts, _ = daily_counts(spark, scratch, waves)
    assert counts == [("2022-01-20", 1, 1), ("2022-02-01", None, 1)]
