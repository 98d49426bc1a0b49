"""Build small sheet tables for tests, with legend rows and the full raw layout."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession

from comanda.sources.sheets import ORDERS, SALES, STAFF

LOADED = dt.datetime(2022, 3, 10, 1, 0, 0)

_RAW_STAFF = [
    "employee_id", "first_name", "last_name", "branch_id", "branch_name", "fk_branch_id", "role_id",
    "role_name", "shift_id", "shift_name", "hire_date", "base_salary", "years_experience",
    "annual_absence_days", "orders_attended", "customer_rating", "kpi_productivity", "kpi_satisfaction",
    "kpi_attendance_pct",
]


def _schema(spec) -> str:
    cols = [("src_file", "string"), ("src_row", "int")]
    types = {n: t.simpleString() for n, t in spec.columns}
    names = _RAW_STAFF if spec is STAFF else [n for n in spec.column_names if n != "loaded_at"]
    for n in names:
        cols.append((n, types.get(n, "int")))
    cols.append(("loaded_at", "timestamp"))
    return ", ".join(f"{n} {t}" for n, t in cols)


def _dec(v):
    return decimal.Decimal(str(v)) if isinstance(v, (int, float, str)) and not isinstance(v, bool) else v


def sheet_frame(spark: SparkSession, spec, records: list[dict], src_file: str = "file_a.xlsx",
                loaded_at: dt.datetime = LOADED, legend: bool = True):
    """Rows of one delivery: a legend row at position 1 (unless disabled), then the records."""
    schema = _schema(spec)
    fields = [f.split(" ")[0] for f in schema.split(", ")]
    decimals = {n for n, t in spec.columns if t.simpleString().startswith("decimal")}
    rows = []
    start = 1
    if legend:
        rows.append(tuple([src_file, 1] + [None] * (len(fields) - 3) + [loaded_at]))
        start = 2
    for i, rec in enumerate(records):
        vals = []
        for f in fields:
            if f == "src_file":
                vals.append(rec.get("src_file", src_file))
            elif f == "src_row":
                vals.append(rec.get("src_row", start + i))
            elif f == "loaded_at":
                vals.append(rec.get("loaded_at", loaded_at))
            else:
                v = rec.get(f)
                vals.append(_dec(v) if f in decimals and v is not None else v)
        rows.append(tuple(vals))
    return spark.createDataFrame(rows, schema)


def write_folder(folder: str, orders=None, sales=None, staff=None) -> str:
    """Write the three sheet tables into ``folder``; missing ones are written empty."""
    spark = SparkSession.getActiveSession()
    for spec, df in ((ORDERS, orders), (SALES, sales), (STAFF, staff)):
        if df is None:
            df = spark.createDataFrame([], _schema(spec))
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{spec.table}.parquet"))
    return folder


def order(order_id, order_date, branch_id, branch_name, employee_id, quantity, unit_price, discount_pct,
          subtotal, status, prep, product_id=1, product_name="Classic Burger", **extra):
    rec = dict(order_id=order_id, order_date=order_date, year=None, month=None, quarter=None,
               branch_id=branch_id, branch_name=branch_name, channel_id=1, channel_name="Local",
               status_id=1, order_status=status, product_id=product_id, product_name=product_name,
               quantity=quantity, unit_price=unit_price, discount_pct=discount_pct, subtotal=subtotal,
               employee_id=employee_id, payment_method_id=4, payment_method="Efectivo",
               preparation_time_min=prep, kpi_avg_ticket=subtotal, kpi_service_time_min=10,
               kpi_cancellation_rate=0)
    rec.update(extra)
    return rec


def sale(sale_id, order_id, sale_date, branch_id, branch_name, net_revenue, product_id=1,
         product_name="Classic Burger", quantity_sold=1, **extra):
    rec = dict(sale_id=sale_id, sale_date=sale_date, order_id=order_id, branch_id=branch_id,
               branch_name=branch_name, channel_id=1, channel_name="Local", product_id=product_id,
               product_name=product_name, quantity_sold=quantity_sold, unit_price=net_revenue,
               discount_pct=0, gross_revenue=net_revenue, net_revenue=net_revenue, production_cost=1,
               payment_method_id=4, payment_method="Efectivo", kpi_gross_margin_pct=30,
               kpi_net_revenue=net_revenue, kpi_avg_ticket=net_revenue)
    rec.update(extra)
    return rec


def employee(employee_id, branch_id, branch_name, first="Ana", last="Diaz", role="Cajero",
             shift="Mañana (8-16h)", salary=1500, **extra):
    rec = dict(employee_id=employee_id, first_name=first, last_name=last, branch_id=branch_id,
               branch_name=branch_name, fk_branch_id=branch_id, role_id=1, role_name=role, shift_id=1,
               shift_name=shift, hire_date="2020-01-01", base_salary=salary, years_experience=1,
               annual_absence_days=2, orders_attended=10, customer_rating=4, kpi_productivity=10,
               kpi_satisfaction=4, kpi_attendance_pct=95)
    rec.update(extra)
    return rec
