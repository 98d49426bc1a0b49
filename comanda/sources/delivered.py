"""Daily load of delivered workbook files into the landing tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from comanda.operators.session import scratch_folder, stored
from comanda.sources.landing import append_landing, require_landed
from comanda.sources.sheets import SHEETS
from comanda.sources.workbook import cell_value, typed_sheet, workbook_rows

log = logging.getLogger(__name__)

# Column order of the combined rows; a column that several sheets share appears once.
RECORD_COLUMNS = (
    "order_id", "order_date", "sale_id", "sale_date", "employee_id", "year", "month", "quarter", "branch_id",
    "branch_name", "channel_id", "channel_name", "status_id", "order_status", "product_id", "product_name", "quantity",
    "quantity_sold", "unit_price", "discount_pct", "subtotal", "gross_revenue", "net_revenue", "production_cost",
    "payment_method_id", "payment_method", "preparation_time_min", "kpi_avg_ticket", "kpi_service_time_min",
    "kpi_cancellation_rate", "kpi_gross_margin_pct", "kpi_net_revenue", "first_name", "last_name", "role_id",
    "role_name", "shift_id", "shift_name", "hire_date", "base_salary", "years_experience", "annual_absence_days",
    "orders_attended", "customer_rating", "kpi_productivity", "kpi_satisfaction", "kpi_attendance_pct",
)


def delivered_rows(files: DataFrame) -> DataFrame:
    """Raw rows of all three sheets of every file, with ``sheet``, ``src_row`` and ``cells``.

    Fails when a file lacks a sheet or one of its headers.  The second branch
    column of the staff sheet is never used, so it may be missing.
    """
    required = {s.sheet: [h for h, c in s.headers.items() if c not in s.dropped] for s in SHEETS}
    return workbook_rows(files, [s.sheet for s in SHEETS], required=required)


def records(rows: DataFrame) -> DataFrame:
    """One typed row per record of any sheet; columns that its sheet lacks are null.

    Legend rows and rows whose own id is empty are no records.  ``sheet_row``
    is the row number that the spreadsheet shows.
    """
    types = {"employee_id": StringType()}
    text = {name: F.lit(None).cast("string") for name in RECORD_COLUMNS}
    own_id = F.lit(None).cast("string")
    for spec in SHEETS:
        types = dict(spec.columns) | types
        for header, name in spec.headers.items():
            cell = F.when(F.col("sheet") == spec.sheet, F.col("cells")[header])
            if name in text:
                text[name] = F.coalesce(cell, text[name])
            if name == spec.key:
                own_id = F.coalesce(cell, own_id)
    return rows.where((F.col("src_row") > 1) & (own_id != "")).select(
        "delivery_id", "file_name", "loaded_at", "sheet", (F.col("src_row") + 2).alias("sheet_row"),
        *[cell_value(text[name], types[name]).alias(name) for name in RECORD_COLUMNS],
    )


def load_workbooks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land every delivered workbook and return its records.

    Orders, sales and staff are appended to their landing tables under
    ``target`` (by default a new folder that lasts as long as the session), and
    the rows appended to each are logged.  Fails when no file has arrived.
    """
    files = require_landed(spark.read.parquet(f"{folder.rstrip('/')}/workbooks.parquet"))
    rows = stored(delivered_rows(files), "workbook-rows")
    target = target or scratch_folder(spark, "landing")
    for spec in SHEETS:
        own = rows.where(F.col("sheet") == spec.sheet).withColumnRenamed("file_name", "src_file")
        sheet = typed_sheet(own, spec).where(F.col(spec.key) != "")
        log.info("%s: %d rows appended", spec.landing, append_landing(sheet, spec, target))
    return records(rows)
