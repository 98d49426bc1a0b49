"""Channel reports, the landing profile and the preview, worked out by hand on made-up orders."""

import pytest

from comanda.plans import analyses, warehouse
from comanda.sources import landing
from tests.sheets import ORDERS, SALES, STAFF, employee, order, sale, sheet_frame, write_folder


def test_channels_are_ranked_by_orders(spark, scratch):
    rows = [("A", "Local", 10, 5), ("B", "Telefono", 20, 7), ("C", "TELÉFONO", 30, 8), ("D", "Web", 5, None), ("E", "Local", 1, 6)]
    folder = write_folder(scratch, sheet_frame(spark, ORDERS, [
        order(k, "2023-04-02", 1, "Centro", 7, 1, v, 0, v, "Cancelado", prep, channel_name=c) for k, c, v, prep in rows
    ]))
    found = {r.channel_name: tuple(r) for r in analyses.channel_rank_monthly(spark, folder).collect()}
    assert {c: (r[3], int(r[4]), r[5] and float(r[5]), r[6]) for c, r in found.items()} == {
        "In-Store": (2, 11, 5.5, 1), "Phone": (2, 50, 7.5, 1), "Web": (1, 5, None, 3),
    }


def test_profile_and_preview_see_legend_rows(spark, scratch):
    folder = write_folder(scratch, sheet_frame(spark, ORDERS, [
        order(k, None, 1, "Centro", 7, 1, 1, 0, 1, "Cancelado", 5) for k in "ABC"
    ]))
    profile = {r.column_name: (r.data_type, r.row_count, r.null_count) for r in landing.profile_landing(spark, folder).collect()
               if r.table_name == "order_sheet"}
    assert profile["order_date"] == ("string", 4, 4) and profile["branch_id"] == ("int", 4, 1) and profile["src_row"] == ("int", 4, 0)
    assert [(r.src_row, r.order_id) for r in landing.preview_orders(spark, folder).collect()] == [(1, None), (2, "A"), (3, "B")]


@pytest.mark.parametrize("report", [analyses.unmatched_fact_keys, analyses.reconcile_layers])
def test_only_columns_of_the_report_are_stored(spark, scratch, monkeypatch, report):
    folder = write_folder(
        scratch,
        sheet_frame(spark, ORDERS, [order("A", "2023-04-02", 1, "Centro", 7, 1, 10, 0, 10, "Entregado", 5)]),
        sheet_frame(spark, SALES, [sale("S", "A", "2023-04-02", 1, "Centro", "10.00")]),
        sheet_frame(spark, STAFF, [employee("7", 1, "Centro")]),
    )
    kept = {}
    monkeypatch.setattr(warehouse, "stored", lambda df, purpose: kept.setdefault(purpose, df))
    assert report(spark, folder).count() > 0
    assert kept and not {"loaded_at", "payment_method", "unit_price"} & {c for df in kept.values() for c in df.columns}
