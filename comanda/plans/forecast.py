"""Daily order forecasts per branch, for staffing and purchasing.

A branch's forecast is its recent daily level, times the share of the weekday,
times what the season does to the whole chain.  Everything is fitted from orders
per branch and day, so the orders themselves are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.session import stored
from comanda.plans.warehouse import Warehouse

FIRST_DAY, DAYS = dt.date(2024, 12, 1), 31
#: Whole weeks, so that every weekday is seen equally often.
WINDOW_DAYS = 364
#: An order this many days old says half as much about the level as one of today.
HALF_LIFE = 120
#: Orders' worth of belief that a branch's week looks like the chain's.
CHAIN_ORDERS = 200


def _level(daily: DataFrame, first_day: dt.date) -> DataFrame:
    """Each branch's weighted mean of daily orders in the window before ``first_day``, from its first order on."""
    age = F.datediff(F.lit(first_day), "order_date")
    seen = F.least(F.max(age), F.lit(WINDOW_DAYS))
    decay = 0.5 ** (1 / HALF_LIFE)
    weights = F.lit(decay) * (1 - F.pow(F.lit(decay), seen)) / (1 - decay)  # of days 1 to seen
    weighted = F.sum(F.when(age <= WINDOW_DAYS, F.col("orders") * F.pow(F.lit(decay), age)).otherwise(0.0))
    return daily.where(age > 0).groupBy("branch_id").agg((weighted / weights).alias("level"))


def _season(daily: DataFrame, first_day: dt.date, days: int) -> float:
    """How far the chain exceeded its own level in the same weeks a year ago; 1 without such a record."""
    then = first_day - dt.timedelta(days=WINDOW_DAYS)
    level = _level(daily, then).agg(F.sum("level")).first()
    mean = daily.where(F.datediff("order_date", F.lit(then)).between(0, days - 1)).agg(F.sum("orders") / days).first()
    if not level[0] or not mean[0]:
        return 1.0
    return min(2.0, max(0.5, mean[0] / level[0]))


def forecast_orders(orders: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Expected and actual orders of every branch for ``days`` days from ``first_day``.

    ``orders`` has ``branch_id`` and ``order_date``; rows lacking either are left
    out.  Branches without an order before ``first_day`` have no forecast.  Later
    orders are only counted, never learned from.
    """
    counts = orders.where("branch_id IS NOT NULL AND order_date IS NOT NULL").groupBy("branch_id", "order_date")
    daily = stored(counts.agg(F.count(F.lit(1)).alias("orders")), "daily-orders")
    past = daily.where(F.col("order_date") < F.lit(first_day))
    age = F.datediff(F.lit(first_day), "order_date")
    recent = past.where(age <= WINDOW_DAYS).withColumn("weekday", F.dayofweek("order_date"))
    chain = recent.groupBy("weekday").agg(F.sum("orders").alias("n")).collect()  # seven rows at most
    total = sum(r.n for r in chain)
    usual = {r.weekday: r.n / total for r in chain}
    weekdays = [F.sum(F.when(F.col("weekday") == d, F.col("orders")).otherwise(0)).alias(f"d{d}") for d in range(1, 8)]
    shares = recent.groupBy("branch_id").agg(F.sum("orders").alias("all"), *weekdays).select(
        "branch_id", F.array(*[
            7 * (F.col(f"d{d}") + CHAIN_ORDERS * usual.get(d, 0.0)) / (F.col("all") + CHAIN_ORDERS) for d in range(1, 8)
        ]).alias("shares"),
    )
    last_day = first_day + dt.timedelta(days=days - 1)
    calendar = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("order_date")
    share = F.element_at("shares", F.dayofweek("order_date"))
    expected = F.col("level") * share * _season(past, first_day, days)
    return (
        _level(past, first_day).join(shares, "branch_id", "left")
        .select("branch_id", "level", "shares", calendar)
        .join(daily, ["branch_id", "order_date"], "left")
        .select(
            "branch_id", "order_date", F.coalesce(expected, F.lit(0.0)).alias("forecast_orders"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        )
    )


def forecast_branch_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch's daily orders of December 2024, as forecast from all earlier orders."""
    return forecast_orders(Warehouse(spark, folder).orders("branch_id", "order_date"), FIRST_DAY, DAYS)
