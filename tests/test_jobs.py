"""Nightly entry points: landing, quality audit history and the warehouse build."""

import datetime as dt
import os

import pytest

from comanda.operators.quality import QualityCheckFailed
from comanda.plans import checks, ods
from comanda.plans.warehouse import Warehouse
from comanda.sources import landing
from comanda.sources.sheets import ORDERS, SALES, STAFF, NothingLandedError, SHEETS, read_sheet_table
from tests.sheets import employee, order, sale, sheet_frame, write_folder


def test_extract_and_land_appends_again_on_rerun(spark, small_dir, scratch):
    first = {r.table_name: r.rows_appended for r in landing.extract_and_land(spark, small_dir, scratch).collect()}
    second = {r.table_name: r.rows_appended for r in landing.extract_and_land(spark, small_dir, scratch).collect()}
    assert first == second
    for spec in SHEETS:
        raw = read_sheet_table(spark, small_dir, spec)
        expected = raw.where(f"src_row > 1 AND {spec.key} IS NOT NULL").count()
        assert first[spec.landing] == expected
        assert spark.read.parquet(os.path.join(scratch, spec.landing)).count() == 2 * expected


def test_nothing_landed_fails(spark, scratch):
    folder = write_folder(scratch)
    with pytest.raises(NothingLandedError):
        landing.landed_file_manifest(spark, folder)
    with pytest.raises(NothingLandedError):
        landing.extract_and_land(spark, folder, os.path.join(scratch, "target"))


def test_audit_history_skips_a_recorded_run(spark, small_dir, scratch):
    history = os.path.join(scratch, "audit")
    when = dt.datetime(2025, 1, 2, 3, 0)
    run = checks.quality_audit_log(spark, small_dir, run_id="night-1", checked_at=when)
    assert run.count() == 90
    assert checks.append_audit(spark, run, history) == 90
    assert checks.append_audit(spark, run, history) == 0
    other = checks.quality_audit_log(spark, small_dir, run_id="night-2", checked_at=when)
    assert checks.append_audit(spark, other, history) == 90
    stored = spark.read.parquet(history)
    assert sorted(r[0] for r in stored.groupBy("run_id").count().select("count").collect()) == [90, 90]


def test_suite_marks_layers_after_the_first_failure_skipped(spark, small_dir):
    report = checks.quality_suite(spark, small_dir).collect()
    assert len(report) == 90
    by_layer = {}
    for r in report:
        by_layer.setdefault(r.layer, set()).add(r.status)
    failed = [layer for layer, _ in checks.LAYERS if "fail" in by_layer[layer]]
    assert len(failed) <= 1
    if failed:
        later = [layer for layer, _ in checks.LAYERS][[layer for layer, _ in checks.LAYERS].index(failed[0]) + 1:]
        assert all(by_layer[layer] == {"skipped"} for layer in later)


def test_star_schema_checks_work_out_current_orders_once(spark, scratch, monkeypatch):
    # Made-up rows with missing values, a repeated order, a branch with two names and an unknown employee.
    orders = sheet_frame(spark, ORDERS, [
        order("A", "2022-01-01", 1, "Centro", 1, 1, 5, 0, "5.00", "Entregado", 5),
        order("A", "2022-01-01", 1, "Centro", 1, 1, 5, 0, "5.00", "Entregado", 5),
        order("B", "no date", 1, "Norte", 7, None, 5, 0, None, "Entregado", 5),
        order("C", "2022-01-02", None, None, None, 1, 5, 0, "5.00", None, 5, product_id=None, product_name=None),
    ])
    sales = sheet_frame(spark, SALES, [
        sale("S", "A", "2022-01-01", 1, "Centro", "5.00"), sale("T", "B", None, None, None, None),
    ])
    staff = sheet_frame(spark, STAFF, [employee("1", 1, "Centro"), employee("2", None, None)])
    folder = write_folder(scratch, orders, sales, staff)
    whole = checks.layer_report(Warehouse(spark, folder), checks.WAREHOUSE_RULES).collect()
    build_orders, asked = ods.build_ods_orders, []
    monkeypatch.setattr(ods, "build_ods_orders", lambda rows, columns=(): asked.append(columns) or build_orders(rows, columns))
    report = checks.check_warehouse_layer(spark, folder).collect()
    assert report == whole and len(report) == 37 and sum(r.failures for r in report) > 0
    assert asked == [checks.CHECKED_ORDER_COLUMNS]


def test_failed_rules_fail_the_run_after_its_report_is_stored(spark, small_dir, scratch):
    history = os.path.join(scratch, "audit")
    with pytest.raises(QualityCheckFailed):
        checks.checked_run(spark, small_dir, history)
    assert spark.read.parquet(history).where("failures > 0").count() > 0
