"""Operational store: the current version of every order, sale and employee.

Each model keeps the latest landed row per business key (exact text), parses
the date text, widens integers, and translates the Spanish labels to English,
matching case- and accent-insensitively while keeping other values as given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from comanda.functions.dates import parse_date_text
from comanda.functions.labels import CHANNEL, ORDER_STATUS, PAYMENT_METHOD, ROLE, SHIFT, translate_label
from comanda.operators.current import DELIVERY_ORDER, latest_per_key
from comanda.sources.sheets import ORDERS, SALES, STAFF, land_with_source

_BIG = LongType()


def _long(name: str):
    return F.col(name).cast(_BIG).alias(name)


def current_rows(rows: DataFrame, spec, columns: Sequence[str] = ()) -> DataFrame:
    """The latest landed version of each key, from translated rows with their source.

    With ``columns`` only those are kept.  They alone travel to the aggregate,
    so Spark reads nothing else but the key and what orders the versions.
    """
    kept = [spec.key, *[c for c in columns if c != spec.key]] if columns else rows.drop("src_file", "src_row").columns
    order = [c for c in DELIVERY_ORDER if c not in kept]
    return latest_per_key(rows.select(*kept, *order), spec.key).select(*(columns or kept))


def build_ods_orders(order_sheet: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per order id: the latest landed version, typed and translated."""
    return current_rows(order_columns(land_with_source(order_sheet, ORDERS), "src_file", "src_row"), ORDERS, columns)


def order_columns(o: DataFrame, *extra: str) -> DataFrame:
    """Type and translate landed order rows into the operational order layout."""
    return o.select(
        *extra,
        "order_id",
        _long("branch_id"), _long("channel_id"), _long("status_id"), _long("product_id"),
        _long("employee_id"), _long("payment_method_id"),
        parse_date_text("order_date").alias("order_date"),
        _long("year"), _long("month"), _long("quarter"),
        "branch_name", "channel_name",
        translate_label("order_status", ORDER_STATUS).alias("order_status"),
        "product_name",
        translate_label("payment_method", PAYMENT_METHOD).alias("payment_method"),
        translate_label("channel_name", CHANNEL).alias("channel_name_en"),
        _long("quantity"), "unit_price", "discount_pct", "subtotal",
        _long("preparation_time_min"), "kpi_avg_ticket", "kpi_service_time_min",
        "kpi_cancellation_rate", "loaded_at",
    )


def build_ods_sales(sale_sheet: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per sale id: the latest landed version, typed and translated."""
    return current_rows(sale_columns(land_with_source(sale_sheet, SALES), "src_file", "src_row"), SALES, columns)


def sale_columns(s: DataFrame, *extra: str) -> DataFrame:
    """Type and translate landed sale rows into the operational sale layout."""
    return s.select(
        *extra,
        "sale_id", "order_id",
        _long("branch_id"), _long("channel_id"), _long("product_id"), _long("payment_method_id"),
        parse_date_text("sale_date").alias("sale_date"),
        _long("year"), _long("month"), _long("quarter"),
        "branch_name",
        translate_label("channel_name", CHANNEL).alias("channel_name"),
        "product_name",
        translate_label("payment_method", PAYMENT_METHOD).alias("payment_method"),
        _long("quantity_sold"), "unit_price", "discount_pct", "gross_revenue", "net_revenue",
        "production_cost", "kpi_gross_margin_pct", "kpi_net_revenue", "kpi_avg_ticket", "loaded_at",
    )


def employee_columns(e: DataFrame, *extra: str) -> DataFrame:
    """Type and translate landed staff rows into the operational employee layout."""
    return e.select(
        *extra,
        "employee_id",
        _long("branch_id"), _long("role_id"), _long("shift_id"),
        "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "branch_name",
        translate_label("role_name", ROLE).alias("role_name"),
        translate_label("shift_name", SHIFT).alias("shift_name"),
        parse_date_text("hire_date").alias("hire_date"),
        "base_salary", "years_experience", "annual_absence_days", _long("orders_attended"),
        "customer_rating", "kpi_productivity", "kpi_satisfaction", "kpi_attendance_pct", "loaded_at",
    )


def build_ods_employees(staff_sheet: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per employee id (exact text): the latest landed row, typed and translated."""
    return current_rows(employee_columns(land_with_source(staff_sheet, STAFF), "src_file", "src_row"), STAFF, columns)
