"""Reference SQL (DuckDB dialect) for the row counts of a full warehouse build, used as a test oracle."""

from __future__ import annotations

from comanda.plans.warehouse_sql import (
    MART_HR_CTES,
    MART_OPERATIONS_CTES,
    MART_SALES_CTES,
    WAREHOUSE_CTES,
)

_MODELS = (
    ("staging", "stg_orders", "landed_orders"), ("staging", "stg_sales", "landed_sales"),
    ("staging", "stg_employees", "landed_staff"), ("ods", "ods_orders", "ods_orders"),
    ("ods", "ods_sales", "ods_sales"), ("ods", "ods_employees", "ods_employees"),
    ("dwh", "dim_date", "dim_date"), ("dwh", "dim_restaurant", "dim_restaurant"),
    ("dwh", "dim_employee", "dim_employee"), ("dwh", "dim_menu_item", "dim_menu_item"),
    ("dwh", "fact_orders", "fact_orders"), ("dwh", "fact_sales", "fact_sales"),
    ("marts", "mart_sales", "mart_sales"), ("marts", "mart_operations", "mart_operations"),
    ("marts", "mart_hr", "mart_hr"),
)

BUILD_WAREHOUSE_SQL = (
    f"WITH {WAREHOUSE_CTES}{MART_SALES_CTES}{MART_OPERATIONS_CTES}{MART_HR_CTES}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{layer}' layer, '{name}' table_name, count(*) row_count FROM {cte}"
        for layer, name, cte in _MODELS
    )
)
