"""The ninety warehouse assertions, layer by layer, and the nightly quality suite.

Staging rules run on the landed rows, ODS rules on the operational store,
warehouse rules on dimensions and facts, and mart rules on the three marts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from comanda.functions.labels import (
    ORDER_STATUS_VALUES,
    PAYMENT_METHOD_VALUES,
    ROLE_VALUES,
    SHIFT_VALUES,
)
from comanda.operators import quality as q
from comanda.plans.marts import QUARTILE_LABELS
from comanda.plans.warehouse import Warehouse
from comanda.sources.sheets import SHEETS, read_sheet_table

CALENDAR_YEARS = (2022, 2023, 2024, 2025)

STAGING_RULES = [
    *q.not_null("staging", "stg_orders", "order_id", "branch_id", "product_id", "employee_id"),
    *q.unique("staging", "stg_orders", "order_id"),
    *q.not_null("staging", "stg_sales", "sale_id", "order_id", "branch_id"),
    *q.unique("staging", "stg_sales", "sale_id"),
    *q.not_null("staging", "stg_employees", "employee_id", "branch_id"),
    *q.unique("staging", "stg_employees", "employee_id"),
]

ODS_RULES = [
    *q.not_null("ods", "ods_orders", "order_id", "order_date", "branch_id", "product_id",
                "employee_id", "order_status", "payment_method"),
    *q.unique("ods", "ods_orders", "order_id"),
    *q.accepted_values("ods", "ods_orders", "order_status", ORDER_STATUS_VALUES),
    *q.accepted_values("ods", "ods_orders", "payment_method", PAYMENT_METHOD_VALUES),
    *q.not_null("ods", "ods_sales", "sale_id", "order_id", "branch_id", "payment_method"),
    *q.unique("ods", "ods_sales", "sale_id"),
    *q.accepted_values("ods", "ods_sales", "payment_method", PAYMENT_METHOD_VALUES),
    *q.not_null("ods", "ods_employees", "employee_id", "full_name", "role_name", "shift_name"),
    *q.unique("ods", "ods_employees", "employee_id"),
    *q.accepted_values("ods", "ods_employees", "role_name", ROLE_VALUES),
    *q.accepted_values("ods", "ods_employees", "shift_name", SHIFT_VALUES),
]

WAREHOUSE_RULES = [
    *q.not_null("dwh", "dim_date", "date_key", "full_date", "year"),
    *q.unique("dwh", "dim_date", "date_key", "full_date"),
    *q.accepted_values("dwh", "dim_date", "year", CALENDAR_YEARS),
    *q.not_null("dwh", "dim_restaurant", "restaurant_key", "branch_id", "is_current"),
    *q.unique("dwh", "dim_restaurant", "restaurant_key", "branch_id"),
    *q.accepted_values("dwh", "dim_restaurant", "is_current", (0, 1)),
    *q.not_null("dwh", "dim_employee", "employee_key", "employee_id", "is_current"),
    *q.unique("dwh", "dim_employee", "employee_key", "employee_id"),
    *q.accepted_values("dwh", "dim_employee", "is_current", (0, 1)),
    *q.not_null("dwh", "dim_menu_item", "menu_item_key", "product_id"),
    *q.unique("dwh", "dim_menu_item", "menu_item_key", "product_id"),
    *q.not_null("dwh", "fact_orders", "order_key", "date_key", "restaurant_key", "employee_key",
                "menu_item_key", "quantity", "subtotal"),
    *q.unique("dwh", "fact_orders", "order_key"),
    *q.not_null("dwh", "fact_sales", "sale_key", "date_key", "restaurant_key", "menu_item_key",
                "gross_revenue", "net_revenue"),
    *q.unique("dwh", "fact_sales", "sale_key"),
]

MART_RULES = [
    *q.not_null("marts", "mart_sales", "branch_name", "year", "month_number", "monthly_net_revenue",
                "running_total_revenue", "branch_revenue_rank"),
    *q.not_null("marts", "mart_operations", "branch_name", "full_date", "daily_order_count",
                "orders_7day_moving_avg", "running_total_orders"),
    *q.not_null("marts", "mart_hr", "employee_id", "full_name", "branch_name", "total_orders_handled",
                "revenue_rank_in_branch", "performance_quartile_label"),
    *q.accepted_values("marts", "mart_hr", "performance_quartile_label", QUARTILE_LABELS),
]

#: What the star-schema rules and the keys of its tables are made from.
CHECKED_ORDER_COLUMNS = (
    "order_id", "branch_id", "product_id", "employee_id", "order_date", "branch_name", "product_name",
    "quantity", "subtotal",
)
CHECKED_SALE_COLUMNS = ("sale_id", "branch_id", "product_id", "sale_date", "gross_revenue", "net_revenue")

LAYERS = (("staging", STAGING_RULES), ("ods", ODS_RULES), ("dwh", WAREHOUSE_RULES), ("marts", MART_RULES))


def _tables(source: Warehouse | Mapping[str, DataFrame], rules) -> dict[str, DataFrame]:
    names = dict.fromkeys(r.table for r in rules)
    if isinstance(source, Warehouse):
        # The order fact stores the current orders; made after it, the dimensions read them from there.
        return {n: source.model(n) for n in sorted(names, key=lambda n: n != "fact_orders")}
    return {n: source[n] for n in names}


def layer_report(source, rules) -> DataFrame:
    """Per-rule failures and ``passed`` for one layer."""
    return q.with_passed(q.evaluate(_tables(source, rules), rules))


def check_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve staging assertions on the landed orders, sales and staff."""
    return layer_report(Warehouse(spark, folder), STAGING_RULES)


def check_ods_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty-three operational-store assertions."""
    return layer_report(Warehouse(spark, folder), ODS_RULES)


def check_warehouse_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The thirty-seven star-schema assertions on dimensions and facts."""
    return layer_report(Warehouse(spark, folder, CHECKED_ORDER_COLUMNS, CHECKED_SALE_COLUMNS), WAREHOUSE_RULES)


def check_mart_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen mart assertions."""
    return layer_report(Warehouse(spark, folder), MART_RULES)


def suite_report(spark: SparkSession, source) -> DataFrame:
    """All ninety assertions, layer by layer, skipping layers after the first failure."""
    layers = [
        (name, (lambda rules=rules: _tables(source, rules)), rules) for name, rules in LAYERS
    ]
    return q.run_layers(spark, layers)


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly quality run over every layer of the warehouse built from ``folder``."""
    return suite_report(spark, Warehouse(spark, folder))


def stamp_run(report: DataFrame, run_id: str, checked_at: dt.datetime) -> DataFrame:
    """Add the run id and check time to every row of a suite report."""
    return report.withColumns({
        "run_id": F.lit(run_id),
        "checked_at": F.lit(checked_at).cast(TimestampType()),
    })


def append_audit(spark: SparkSession, stamped: DataFrame, history_path: str) -> int:
    """Append a stamped run to the audit history unless its run id is already there.

    Returns the number of rows appended (0 for a repeated run id).
    """
    run_ids = [r.run_id for r in stamped.select("run_id").distinct().collect()]
    try:
        seen = spark.read.parquet(history_path).where(F.col("run_id").isin(run_ids)).limit(1).count()
    except Exception as exc:  # a missing history table means nothing is recorded yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        seen = 0
    if seen:
        return 0
    rows = stamped.count()
    stamped.write.mode("append").parquet(history_path)
    return rows


def quality_audit_log(spark: SparkSession, folder: str, run_id: str | None = None,
                      checked_at: dt.datetime | None = None) -> DataFrame:
    """One quality run stamped for the audit history.

    By default the run is named after the latest load times of the three
    sheets, so the same data checked twice is recognised as the same run, and a
    delivery of any sheet makes a new one.
    """
    wh = Warehouse(spark, folder)
    report = suite_report(spark, wh)
    if run_id is None or checked_at is None:
        latest = [
            read_sheet_table(spark, folder, spec).agg(F.max("loaded_at")).first()[0] or dt.datetime(1970, 1, 1)
            for spec in SHEETS
        ]
        run_id = run_id or "-".join(["quality", *[f"{t:%Y%m%dT%H%M%S}" for t in latest]])
        checked_at = checked_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return stamp_run(report, run_id, checked_at)


def checked_run(spark: SparkSession, folder: str, history_path: str) -> None:
    """Nightly gate: store the quality report in the audit history, then fail if a rule failed."""
    report = quality_audit_log(spark, folder)
    append_audit(spark, report, history_path)
    q.raise_on_failure(report)
