"""The incremental mart refresh equals a full rebuild, delivery after delivery."""

import datetime as dt
import os

import pytest

from comanda.operators.versions import VersionedTables
from comanda.plans.refresh import MartRefresh
from tests.sheets import ORDERS, SALES, STAFF, employee, order, sale, sheet_frame

T0 = dt.datetime(2022, 1, 5, 1, 0)


def deliveries(spark):
    """Two made-up deliveries of all three sheets."""
    first = (
        sheet_frame(spark, ORDERS, [
            order("A", "2022-01-01", 1, "Centro", 1, 1, 10, 0, "10.00", "En camino", 5),
            order("B", "2022-01-02", 1, "Centro", 2, 2, 10, 0, "20.00", "Entregado", 7),
            order("C", "2022-01-02", 2, "Norte", 3, 1, 5, 0, "5.00", "Cancelado", 9, product_id=2,
                  product_name="Fries"),
            order("D", "sin fecha", 2, "Norte", 3, 1, 5, 0, "5.00", "Entregado", 9),
        ], src_file="p1.xlsx", loaded_at=T0),
        sheet_frame(spark, SALES, [
            sale("S1", "B", "2022-01-02", 1, "Centro", "20.00"),
            sale("S2", "D", "2022-01-03", 2, "Norte", "5.00"),
        ], src_file="v1.xlsx", loaded_at=T0),
        sheet_frame(spark, STAFF, [
            employee("1", 1, "Centro"), employee("2", 1, "Centro"), employee("3", 2, "Norte"),
        ], src_file="e1.xlsx", loaded_at=T0),
    )
    later = T0 + dt.timedelta(days=3)
    second = (
        sheet_frame(spark, ORDERS, [
            # A moves to another day and is delivered; E brings a second spelling of branch 1.
            order("A", "2022-01-03", 1, "Centro", 1, 1, 10, 0, "10.00", "Entregado", 6),
            order("E", "2022-01-04", 1, "CENTRO", 2, 1, 8, 0, "8.00", "Entregado", 4, product_id=2,
                  product_name="Fries Large"),
        ], src_file="p2.xlsx", loaded_at=later),
        sheet_frame(spark, SALES, [
            sale("S3", "A", "2022-01-03", 1, "Centro", "10.00"),
            sale("S1", "B", "2022-01-02", 1, "Centro", "19.00"),
        ], src_file="v2.xlsx", loaded_at=later),
        sheet_frame(spark, STAFF, [
            employee("2", 2, "Norte", role="Supervisor de turno"), employee("7", 1, "Centro"),
        ], src_file="e2.xlsx", loaded_at=later),
    )
    return first, second


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changed_parts_are_written_and_others_stay(spark, scratch):
    tables = VersionedTables(spark, os.path.join(scratch, "tables"))
    assert tables.read("t") is None
    with tables.change():
        tables.replace_parts("t", spark.createDataFrame([(1, 0), (2, 1)], "v int, p int"), "p", [0, 1])
    early = tables.read("t")
    with tables.change():
        tables.replace_parts("t", spark.createDataFrame([(3, 1), (4, 2)], "v int, p int"), "p", [1, 2])
        assert rows(tables.read("t", [1])) == [(3, 1)]
    assert rows(tables.read("t")) == [(1, 0), (3, 1), (4, 2)]
    assert rows(early) == [(1, 0), (2, 1)]
    assert tables.read("t", [9]) is None


def test_empty_delivery_changes_nothing(spark, scratch):
    orders = deliveries(spark)[0][0]
    refresh = MartRefresh(spark, os.path.join(scratch, "state"), buckets=4)
    refresh.apply(orders)
    before = rows(refresh.mart_operations())
    refresh.apply(orders.limit(0))
    assert rows(refresh.mart_operations()) == before


def test_current_rows_are_kept_with_the_columns_of_the_marts(spark, scratch):
    first, second = deliveries(spark)
    refresh = MartRefresh(spark, os.path.join(scratch, "state"), buckets=4)
    refresh.apply(*first)
    refresh.apply(*second)
    kept = refresh.tables.read("current/orders")
    assert not {"payment_method", "unit_price", "channel_name"} & set(kept.columns)
    assert {r.order_id for r in kept.collect()} == set("ABCDE")
