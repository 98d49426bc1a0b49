"""Edge cases of the warehouse models on small hand-made deliveries."""

import pytest

from comanda.plans import analyses
from comanda.plans.warehouse import Warehouse
from comanda.sources.sheets import MissingSheetColumnError, land
from tests.sheets import ORDERS, SALES, STAFF, order, sale, sheet_frame, write_folder


def build(spark, tmp_path, orders=(), sales=(), staff=(), **kw):
    folder = str(tmp_path)
    write_folder(folder,
                 sheet_frame(spark, ORDERS, list(orders), **kw),
                 sheet_frame(spark, SALES, list(sales), **kw),
                 sheet_frame(spark, STAFF, list(staff), **kw))
    return folder


def test_legend_rows_and_null_keys_are_dropped(spark, tmp_path):
    valid_looking = order("L1", "2022-01-01", 1, "Centro", 1, 1, 5, 0, 5, "Entregado", 5)
    rows = sheet_frame(spark, ORDERS, [valid_looking, order(None, "2022-01-01", 1, "Centro", 1, 1, 5, 0, 5,
                                                            "Entregado", 5)], legend=False)
    other = sheet_frame(spark, ORDERS, [dict(valid_looking, src_row=1),
                                        order("K2", "2022-01-02", 1, "Centro", 1, 1, 5, 0, 5, "Entregado", 5)],
                        src_file="file_b.xlsx", legend=False)
    landed = land(rows.unionByName(other), ORDERS)
    assert [r.order_id for r in landed.collect()] == ["K2"]


def test_missing_column_fails_and_extra_column_is_ignored(spark):
    rows = sheet_frame(spark, ORDERS, [order("A", "2022-01-01", 1, "C", 1, 1, 5, 0, 5, "Entregado", 5)])
    assert land(rows.withColumn("extra", rows.src_row), ORDERS).count() == 1
    with pytest.raises(MissingSheetColumnError):
        land(rows.drop("subtotal"), ORDERS)


def test_top_products_tie_at_the_cut_is_settled_by_name(spark, tmp_path):
    orders = [order(f"O{p}", "2022-01-01", 1, "C", 1, 1, 5, 0, 5, "Entregado", 5, product_id=p,
                    product_name=n) for p, n in enumerate(["Dd", "Cc", "Bb", "Aa"], start=1)]
    sales = [sale(f"S{p}", f"O{p}", "2022-01-01", 1, "C", v, product_id=p)
             for p, v in ((1, "30.00"), (2, "20.00"), (3, "10.00"), (4, "10.00"))]
    folder = build(spark, tmp_path, orders, sales)
    top = analyses.top_products_by_branch(spark, folder).orderBy("product_rank_in_branch").collect()
    assert [r.product_name for r in top] == ["Dd", "Cc", "Aa"]


def test_warehouse_layers_share_current_orders(spark, tmp_path):
    orders = [order("A", "2022-01-01", 1, "C", 1, 1, 5, 0, 5, "En camino", 5),
              order("A", "2022-01-01", 1, "C", 1, 1, 5, 0, 5, "Entregado", 5, src_row=9)]
    folder = build(spark, tmp_path, orders)
    wh = Warehouse(spark, folder)
    assert [r.order_status for r in wh.ods_orders.collect()] == ["Delivered"]
    assert wh.fact_orders.count() == 1
