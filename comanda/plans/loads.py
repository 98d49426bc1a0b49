"""Replay-safe loads of order and sale deliveries.

``idempotent_*_load`` keeps only keys never seen before; ``upsert_orders_latest``
keeps the latest landed version of every order.  The query functions return
the state such loads converge to when every delivery has been applied, which
does not depend on how deliveries are grouped into runs; the ``*_into``
functions apply deliveries to a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators.incremental import append_unseen, merge_latest, unseen_rows, upsert_latest
from comanda.sources.sheets import ORDERS, SALES, land_with_source, read_sheet_table


def landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return land_with_source(read_sheet_table(spark, folder, ORDERS), ORDERS)


def landed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return land_with_source(read_sheet_table(spark, folder, SALES), SALES)


def idempotent_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as an append-only load of unseen order ids leaves them: first landing per id."""
    return unseen_rows(None, landed_orders(spark, folder), ORDERS.key)


def idempotent_sale_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sales as an append-only load of unseen sale ids leaves them: first landing per id."""
    return unseen_rows(None, landed_sales(spark, folder), SALES.key)


def upsert_orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current-orders table: the latest landed version of every order id."""
    return merge_latest(None, landed_orders(spark, folder), ORDERS.key)


def load_orders_into(spark: SparkSession, delivery: DataFrame, target: str) -> int:
    """Append the delivery's unseen order ids to ``target``; returns rows appended."""
    return append_unseen(spark, land_with_source(delivery, ORDERS), ORDERS.key, target)


def load_sales_into(spark: SparkSession, delivery: DataFrame, target: str) -> int:
    """Append the delivery's unseen sale ids to ``target``; returns rows appended."""
    return append_unseen(spark, land_with_source(delivery, SALES), SALES.key, target)


def upsert_orders_into(spark: SparkSession, delivery: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge a delivery into the stored current-orders table at ``target``."""
    upsert_latest(spark, land_with_source(delivery, ORDERS), ORDERS.key, target, buckets)
