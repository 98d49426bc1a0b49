"""Approximate dashboards checked against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from comanda.plans import analyses
from comanda.plans.warehouse import Warehouse


def _rank_ok(values, got, q, n):
    """``got`` is present and its ascending rank is within 1% of n (plus one position) of q*n."""
    values = sorted(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = len(values) - values[::-1].index(got)
    target = q * n
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_prep_time_quantiles_are_within_rank_error(spark, medium_dir):
    o = Warehouse(spark, medium_dir).ods_orders.where(
        F.col("order_date").isNotNull() & F.col("preparation_time_min").isNotNull())
    groups = {}
    for r in o.select("branch_id", F.year("order_date").alias("y"), F.month("order_date").alias("m"),
                      "preparation_time_min").collect():
        groups.setdefault((r.branch_id, r.y, r.m), []).append(r.preparation_time_min)
    got = analyses.approx_prep_time_quantiles(spark, medium_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.branch_id, r.year, r.month)]
        assert r.order_count == len(vals)
        assert _rank_ok(vals, r.median_prep_min, 0.5, len(vals))
        assert _rank_ok(vals, r.p90_prep_min, 0.9, len(vals))


def test_order_value_quartiles_are_within_rank_error(spark, medium_dir):
    o = Warehouse(spark, medium_dir).ods_orders.where(F.col("subtotal").isNotNull())
    groups = {}
    for r in o.select("branch_id", F.year("order_date").alias("y"), "subtotal").collect():
        groups.setdefault((r.branch_id, r.y), []).append(r.subtotal)
    for r in analyses.approx_order_value_quantiles(spark, medium_dir).collect():
        vals = groups[(r.branch_id, r.year)]
        assert r.order_count == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q, len(vals))


def test_distinct_order_estimates_within_five_percent(spark, medium_dir):
    exact = {}
    sheet = Warehouse(spark, medium_dir).order_sheet.where("src_row > 1 AND order_id IS NOT NULL")
    from comanda.functions.dates import parse_date_text
    rows = sheet.select(F.col("branch_id").cast("long").alias("b"), parse_date_text("order_date").alias("d"),
                        "order_id").collect()
    for r in rows:
        key = (r.b, r.d.year if r.d else None, r.d.month if r.d else None)
        exact.setdefault(key, []).append(r.order_id)
    got = analyses.approx_distinct_orders(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        ids = exact[(r.branch_id, r.year, r.month)]
        assert r.landed_rows == len(ids)
        true = len(set(ids))
        assert math.isclose(r.distinct_orders_est, true, rel_tol=0.05), (r, true)
