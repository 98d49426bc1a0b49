"""Reporting marts: monthly sales, daily operations and employee performance.

Every mart aggregates the fact first and only then applies its windows, so the
windows run over branch-months, branch-days or employees rather than over
order rows.  Branches are grouped by name, as the reports present them, and
failed lookups group under NULL like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from comanda.functions.numeric import exact_mean, growth_percent, percent_of
from comanda.operators.dimension import broadcast_if_small
from comanda.operators.numbering import ntile_rows, percent_rank_rows

QUARTILE_LABELS = ("Top 25%", "Upper Middle 25%", "Lower Middle 25%", "Bottom 25%")


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    # The calendar is bounded by its date range, so it is always broadcast.
    return F.broadcast(dim_date.select("date_key", *cols))


def _branches(dim_restaurant: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_restaurant.select("restaurant_key", "branch_name"))


def sales_by_month(fact_sales: DataFrame, dim_date: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Monthly sales aggregates per branch name (before any window)."""
    s = (
        fact_sales.select(
            "date_key", "restaurant_key", "sale_id", "gross_revenue", "net_revenue",
            "gross_profit", "quantity_sold", "kpi_gross_margin_pct",
        )
        .join(_calendar(dim_date, *SALES_MONTH_KEYS[:-1]), "date_key", "left")
        .join(_branches(dim_restaurant), "restaurant_key", "left")
    )
    return aggregate_sales_month(s)


SALES_MONTH_KEYS = ("year", "month_number", "month_name", "quarter_number", "quarter_name", "branch_name")


def aggregate_sales_month(star: DataFrame) -> DataFrame:
    """Per (month, branch name) sums, count and mean margin of sale rows joined to their dimensions."""
    return star.groupBy(*SALES_MONTH_KEYS).agg(
        F.sum("gross_revenue").alias("monthly_gross_revenue"),
        F.sum("net_revenue").alias("monthly_net_revenue"),
        F.sum("gross_profit").alias("monthly_gross_profit"),
        F.sum("quantity_sold").alias("monthly_quantity_sold"),
        F.count("sale_id").alias("monthly_transaction_count"),
        F.avg("kpi_gross_margin_pct").alias("avg_gross_margin_pct"),
    )


def build_mart_sales(fact_sales: DataFrame, dim_date: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Monthly branch report: running totals, previous-month growth, rank and percentile."""
    return mart_sales_windows(sales_by_month(fact_sales, dim_date, dim_restaurant))


def mart_sales_windows(m: DataFrame) -> DataFrame:
    """The monthly sales report from its per-branch-month aggregates."""
    by_month = Window.partitionBy("branch_name").orderBy(
        F.col("year").asc_nulls_first(), F.col("month_number").asc_nulls_first()
    )
    in_month = Window.partitionBy("year", "month_number").orderBy(
        F.col("monthly_net_revenue").desc_nulls_last()
    )
    prev = F.lag("monthly_net_revenue").over(by_month)
    running = F.sum("monthly_net_revenue").over(
        by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reported = m.select(
        "year", "month_number", "month_name", "quarter_number", "quarter_name", "branch_name",
        "monthly_gross_revenue", "monthly_net_revenue", "monthly_gross_profit",
        "monthly_quantity_sold", "monthly_transaction_count", "avg_gross_margin_pct",
        running.cast(DecimalType(30, 2)).alias("running_total_revenue"),
        prev.alias("prev_month_revenue"),
        growth_percent(F.col("monthly_net_revenue"), prev).alias("mom_growth_pct"),
        F.rank().over(in_month).alias("branch_revenue_rank"),
    )
    # The percentile spans every branch-month, so it uses the distributed numbering.
    ranked = percent_rank_rows(reported, "monthly_net_revenue", "__percentile")
    return ranked.select(*reported.columns, F.bround("__percentile", 4).alias("revenue_percentile"))


def orders_by_day(fact_orders: DataFrame, dim_date: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Daily order aggregates per branch name (before any window)."""
    o = (
        fact_orders.select(
            "date_key", "restaurant_key", "order_id", "subtotal", "preparation_time_min", "order_status"
        )
        .join(_calendar(dim_date, *DAY_KEYS[:-1]), "date_key", "left")
        .join(_branches(dim_restaurant), "restaurant_key", "left")
    )
    return aggregate_orders_day(o)


DAY_KEYS = ("full_date", "year", "month_number", "month_name", "week_of_year", "day_name", "is_weekend",
            "branch_name")


def aggregate_orders_day(star: DataFrame) -> DataFrame:
    """Per (day, branch name) counts, revenue, mean preparation time and status counts."""
    return star.groupBy(*DAY_KEYS).agg(
        F.count("order_id").alias("daily_order_count"),
        F.sum("subtotal").alias("daily_revenue"),
        F.avg(F.col("preparation_time_min").cast(DecimalType(20, 0))).alias("avg_prep_time_min"),
        F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_orders"),
        F.count_if(F.col("order_status") == "Delivered").alias("delivered_orders"),
    )


def build_mart_operations(
    fact_orders: DataFrame, dim_date: DataFrame, dim_restaurant: DataFrame
) -> DataFrame:
    """Daily branch report: counts, revenue, prep time, 7-row moving averages, ranks."""
    return mart_operations_windows(orders_by_day(fact_orders, dim_date, dim_restaurant))


def mart_operations_windows(d: DataFrame) -> DataFrame:
    """The daily operations report from its per-branch-day aggregates."""
    by_day = Window.partitionBy("branch_name").orderBy(F.col("full_date").asc_nulls_first())
    last7 = by_day.rowsBetween(-6, Window.currentRow)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day = Window.partitionBy("full_date").orderBy(F.col("daily_revenue").desc_nulls_last())
    return d.select(
        "full_date", "year", "month_number", "month_name", "week_of_year", "day_name", "is_weekend",
        "branch_name", "daily_order_count", "daily_revenue", "avg_prep_time_min",
        "cancelled_orders", "delivered_orders",
        F.round(F.avg(F.col("daily_order_count").cast(DecimalType(20, 0))).over(last7), 2)
        .cast(DecimalType(24, 2)).alias("orders_7day_moving_avg"),
        F.sum("daily_order_count").over(so_far).alias("running_total_orders"),
        F.rank().over(in_day).alias("daily_revenue_rank"),
        F.round(F.avg("avg_prep_time_min").over(last7), 2)
        .cast(DecimalType(28, 2)).alias("prep_time_7day_moving_avg"),
    )


EMPLOYEE_ATTRS = (
    "employee_id", "full_name", "role_name", "shift_name", "branch_name", "hire_date",
    "base_salary", "years_experience",
)


def orders_by_employee(fact_orders: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Per-employee order aggregates; orders without an employee form one NULL row."""
    staff = broadcast_if_small(dim_employee.select("employee_key", *EMPLOYEE_ATTRS))
    o = fact_orders.select("employee_key", "order_id", "subtotal", "preparation_time_min", "order_status")
    # A key is one employee: only their totals travel to a large staff table, not their orders.
    totals = aggregate_employee(o, ["employee_key"])
    return totals.join(staff, "employee_key", "left").select(*EMPLOYEE_ATTRS, *totals.columns[1:])


def aggregate_employee(star: DataFrame, keys: Sequence[str] = EMPLOYEE_ATTRS) -> DataFrame:
    """Per-employee counts, revenue, means and status rates of order rows joined to their employee."""
    orders = F.count("order_id")
    return star.groupBy(*keys).agg(
        orders.alias("total_orders_handled"),
        F.sum("subtotal").alias("total_revenue_generated"),
        F.avg("subtotal").alias("avg_order_value"),
        F.avg(F.col("preparation_time_min").cast(DecimalType(20, 0))).alias("avg_prep_time_min"),
        percent_of(F.count_if(F.col("order_status") == "Cancelled"), orders).alias("cancellation_rate_pct"),
        percent_of(F.count_if(F.col("order_status") == "Delivered"), orders).alias("delivery_success_rate_pct"),
    )


def build_mart_hr(fact_orders: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Employee report: ranks within home branch, top performer, quartile, branch comparison."""
    return mart_hr_windows(orders_by_employee(fact_orders, dim_employee))


def mart_hr_windows(e: DataFrame) -> DataFrame:
    """The employee report from its per-employee aggregates."""
    revenue = F.col("total_revenue_generated")
    # Windows within a branch run over that branch's staff, not its orders.
    branch = Window.partitionBy("branch_name")
    by_revenue = branch.orderBy(revenue.desc_nulls_last())
    by_orders = branch.orderBy(F.col("total_orders_handled").desc_nulls_last())
    first = branch.orderBy(revenue.desc_nulls_last(), F.col("employee_id").asc_nulls_first())
    mean = exact_mean(F.sum(revenue).over(branch), F.count(revenue).over(branch))
    ranked = e.select(
        *e.columns,
        F.rank().over(by_revenue).alias("revenue_rank_in_branch"),
        F.rank().over(by_orders).alias("orders_rank_in_branch"),
        F.when(F.row_number().over(first) == 1, 1).otherwise(0).alias("is_top_performer"),
        F.round(mean, 2).cast(DecimalType(24, 2)).alias("branch_avg_revenue"),
        F.round(revenue - mean, 2).cast(DecimalType(25, 2)).alias("revenue_vs_branch_avg"),
    )
    # The quartile spans every employee, so it uses the distributed numbering.
    quartered = ntile_rows(
        ranked, 4, [revenue.desc_nulls_last(), F.col("employee_id").asc_nulls_first()], "__quartile"
    )
    label = F.when(F.col("__quartile") == 1, QUARTILE_LABELS[0])
    for i, text in enumerate(QUARTILE_LABELS[1:], start=2):
        label = label.when(F.col("__quartile") == i, text)
    return quartered.select(
        *EMPLOYEE_ATTRS, "total_orders_handled", "total_revenue_generated", "avg_order_value",
        "avg_prep_time_min", "cancellation_rate_pct", "delivery_success_rate_pct",
        "revenue_rank_in_branch", "orders_rank_in_branch", "is_top_performer",
        label.alias("performance_quartile_label"), "branch_avg_revenue", "revenue_vs_branch_avg",
    )
