"""Employee and branch history and what hangs on it, on small made-up sheets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comanda.operators.as_of import as_of_join
from comanda.plans import dimensions, history
from comanda.plans.warehouse import Warehouse
from tests.sheets import ORDERS, STAFF, employee, order, sheet_frame, write_folder

D1, D2, D3 = (dt.datetime(2023, m, 5, 8) for m in (1, 2, 3))
OPEN = dt.date(9999, 12, 31)


def staff(spark, *loads):
    parts = [
        sheet_frame(spark, STAFF, [employee("7", b, f"Sede {b}", salary=s) for b, s in rows], src_file=f"e{i}.xlsx", loaded_at=at)
        for i, (at, rows) in enumerate(loads)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spans(df):
    return sorted((r.employee_key, r.branch_id, int(r.base_salary), r.valid_from, r.valid_to, r.is_current) for r in df.collect())


def test_one_day_is_one_snapshot(spark):
    """A raise that is taken back the same day leaves a single version."""
    sheet = staff(spark, (D1, [(1, 1000)]), (D2, [(1, 2000)]), (D2 + dt.timedelta(hours=3), [(1, 1000)]))
    found = history.employee_history(history.staff_snapshots(sheet))
    assert spans(found) == [(1, 1, 1000, D1.date(), OPEN, 1)]


def test_stored_history_keeps_its_keys_in_a_new_place(spark, scratch):
    first = staff(spark, (D1, [(1, 1000)]), (D2, [(1, 2000)]))
    one = history.update_employee_history(spark, first, None, f"{scratch}/one")
    assert [s[0] for s in spans(one)] == [1, 2]
    # More rows of the second day arrive later that day, then a third snapshot.
    more = staff(spark, (D2 + dt.timedelta(hours=3), [(2, 2000)]), (D3, [(2, 2500)]))
    two = history.update_employee_history(spark, more, f"{scratch}/one", f"{scratch}/two")
    assert spans(two) == [
        (1, 1, 1000, D1.date(), D2.date(), 0), (2, 2, 2000, D2.date(), D3.date(), 0), (3, 2, 2500, D3.date(), OPEN, 1),
    ]
    assert spans(spark.read.parquet(f"{scratch}/one")) == spans(one)
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        history.update_employee_history(spark, more, f"{scratch}/one", f"{scratch}/two")


def test_fact_lookups_use_current_rows_only(spark, scratch):
    folder = write_folder(scratch, sheet_frame(spark, ORDERS, [
        order("A", "2023-01-20", 1, "Sede 1", 7, 1, 10, 0, 10, "Entregado", 5),
    ]), None, staff(spark, (D1, [(1, 1000)]), (D2, [(2, 1000)])))
    wh = Warehouse(spark, folder)
    people = history.scd2_employee_history(spark, folder)
    facts = dimensions.join_orders(wh.ods_orders, wh.dim_date, wh.dim_restaurant, people, wh.dim_menu_item).collect()
    assert [f.employee_key for f in facts] == [2]


def test_orders_have_the_employee_version_of_their_day(spark, scratch):
    days = ["2023-01-04", "2023-01-05", "2023-02-04", "2023-02-05", "sin fecha", None]
    orders = [order(f"P{i}", d, 9, "Otra", 7, 1, 10, 0, 10, "Entregado", 5) for i, d in enumerate(days)]
    orders += [order("X", "2023-02-01", 9, "Otra", e, 1, 10, 0, 10, "Cancelado", 5) for e in (None,)]
    orders += [order("Y", "2023-02-01", 9, "Otra", 70, 1, 10, 0, 10, "Cancelado", 5)]
    folder = write_folder(scratch, sheet_frame(spark, ORDERS, orders), None, staff(spark, (D1, [(1, 1000)]), (D2, [(2, 1000)])))
    found = {r.order_id: (r.staff_branch_id, r.employee_key, r.branch_id) for r in history.fact_orders_history(spark, folder).collect()}
    none = (None, None, 9)
    assert found == {"P0": none, "P1": (1, 1, 9), "P2": (1, 1, 9), "P3": (2, 2, 9), "P4": none, "P5": none, "X": none, "Y": none}


def test_a_key_with_most_rows_adds_only_its_dates_to_the_timeline(spark):
    day = F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") % 50).cast("int"))
    rows = spark.range(200_000).select("id", F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("busy").alias("k"), day.alias("at"))
    versions = spark.createDataFrame(
        [("busy", i, dt.date(2023, 1, 1 + 10 * i), dt.date(2023, 1, 11 + 10 * i)) for i in range(2)],
        "k string, n int, since date, until date",
    )
    found = as_of_join(rows, versions, "k", "at", "since", "until", ["n"])
    counts = {r.n: r["count"] for r in found.groupBy("n").count().collect()}
    busy = rows.where("k = 'busy'")
    assert counts[0] == busy.where("at < '2023-01-11'").count() and counts[1] == busy.where("at BETWEEN '2023-01-11' AND '2023-01-20'").count()
    assert sum(counts.values()) == 200_000


def test_branch_names_by_day_open_versions(spark, scratch):
    named = [("2023-01-01", "Norte"), ("2023-01-02", "NORTE "), ("2023-01-03", "Nórte"), ("2023-01-05", "Sur"), ("2023-01-05", "Sur"), ("2023-01-05", "Norte")]
    folder = write_folder(scratch, sheet_frame(spark, ORDERS, [
        order(f"P{i}", d, 3, n, 7, 1, 10, 0, 10, "Entregado", 5) for i, (d, n) in enumerate(named)
    ]))
    found = sorted(tuple(r) for r in history.scd2_branch_history(spark, folder).collect())
    changed = dt.date(2023, 1, 5)
    assert found == [(1, 3, "Norte", dt.date(2023, 1, 1), changed, 0), (2, 3, "Sur", changed, OPEN, 1)]


def test_current_rows_read_only_what_they_are_asked_for(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    plans = {
        "branch_id": wh.orders("branch_id"), "net_revenue": wh.sales("net_revenue"), "base_salary": wh.employees("base_salary"),
    }
    for column, df in plans.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        read = plan[plan.index("ReadSchema"):].split("\n")[0]
        assert read.count(":") == 6 and column in read, read  # the word itself, key, three that order versions, the column
