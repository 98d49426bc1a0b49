"""Restated months and forecasts on small made-up orders."""

import datetime as dt

from pyspark.sql import functions as F

from comanda.plans.forecast import forecast_orders
from comanda.plans.restatements import revenue_restatements
from tests.sheets import ORDERS, order, sheet_frame, write_folder


def test_months_change_as_orders_land(spark, scratch):
    def load(month, file, *orders):
        return sheet_frame(spark, ORDERS, list(orders), src_file=file, loaded_at=dt.datetime(2023, month, 9))

    def sold(key, day, value, status="Entregado"):
        return order(key, day, 1, "Centro", 7, 1, 10, 0, value, status, 5)

    january = load(1, "a.xlsx", sold("A", "2023-01-02", 10), sold("B", "2023-01-03", 20, "En camino"), sold("F", "2023-03-01", 7))
    # B is delivered, A moves to December; nothing lands in February.
    march = load(3, "b.xlsx", sold("B", "2023-01-03", 25), sold("A", "2022-12-31", 10), sold("N", "sin fecha", 99))
    folder = write_folder(scratch, january.unionByName(march))
    found = sorted((str(r.order_month)[:7], str(r.report_month)[:7], r.order_count, int(r.delivered_revenue), int(r.revenue_change))
                   for r in revenue_restatements(spark, folder).collect())
    assert found == [
        ("2022-12", "2023-03", 1, 10, 10), ("2023-01", "2023-01", 2, 10, 10), ("2023-01", "2023-02", 2, 10, 0),
        ("2023-01", "2023-03", 1, 25, 15), ("2023-03", "2023-03", 1, 7, 7),
    ]


def test_forecasts_follow_the_week_and_ignore_the_future(spark):
    first = dt.date(2023, 6, 5)
    day = F.date_add(F.lit(first), -F.col("id").cast("int"))
    busy = F.when(F.dayofweek(day).isin(1, 7), 6).otherwise(2)
    past = spark.range(1, 500).select(F.lit(1).alias("branch_id"), day.alias("order_date"), F.explode(F.sequence(F.lit(1), busy)))
    closed = spark.createDataFrame([(2, dt.date(2020, 1, 1), 1), (None, first, 1), (1, None, 1), (3, first, 1)], past.schema.simpleString()[7:-1])
    future = spark.range(900).select(F.lit(1).alias("branch_id"), F.lit(first).alias("order_date"), F.lit(1).alias("col"))
    known = {(r.branch_id, r.order_date): r for r in forecast_orders(past.union(closed), first, 7).collect()}
    later = {(r.branch_id, r.order_date): r for r in forecast_orders(past.union(closed).union(future), first, 7).collect()}
    assert set(known) == {(b, first + dt.timedelta(days=i)) for b in (1, 2) for i in range(7)}
    assert {k: r.forecast_orders for k, r in known.items()} == {k: r.forecast_orders for k, r in later.items()}
    assert later[1, first].actual_orders == 900 and known[1, first].actual_orders == 0
    for (branch, date), r in known.items():
        expected = 0 if branch == 2 else 6 if date.weekday() > 4 else 2
        assert abs(r.forecast_orders - expected) < 0.2
    assert forecast_orders(past.limit(0), first, 7).count() == 0
