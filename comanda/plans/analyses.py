"""Reconciliation, data-health and reporting analyses over the warehouse.

Each function takes ``(spark, folder)`` with the sheet tables in ``folder``
and returns a DataFrame.  Reports aggregate first and apply windows only to
the aggregated rows (channels per month, products per branch, methods per
month), which stay small however many orders there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from comanda.functions.dates import parse_date_text, utc_date
from comanda.functions.labels import (
    CHANNEL_VALUES,
    ORDER_STATUS_VALUES,
    PAYMENT_METHOD_VALUES,
    ROLE_VALUES,
    SHIFT_VALUES,
)
from comanda.functions.numeric import money_percent_of, percent_of, rounded_mean
from comanda.operators.current import first_per_key
from comanda.operators.dimension import broadcast_if_small
from comanda.plans.deliveries import delivery_report
from comanda.plans.warehouse import Warehouse
from comanda.sources.sheets import ORDERS, SALES, SHEETS, data_rows, land_with_source, read_sheet_table

# ---------------------------------------------------------------- reconciliation


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales whose order id matches no current order (exact text)."""
    wh = Warehouse(spark, folder)
    orders = wh.orders("order_id")
    return wh.sales("sale_id", "order_id", "sale_date", "branch_id", "net_revenue").join(orders, "order_id", "left_anti").select(
        "sale_id", "order_id", "sale_date", "branch_id", "net_revenue"
    )


def delivered_orders_without_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered current orders that no current sale names."""
    wh = Warehouse(spark, folder)
    sold = wh.sales("order_id").where(F.col("order_id").isNotNull())
    return (
        wh.orders("order_id", "order_date", "branch_id", "employee_id", "subtotal", "order_status")
        .where(F.col("order_status") == "Delivered")
        .join(sold, "order_id", "left_anti")
        .select("order_id", "order_date", "branch_id", "employee_id", "subtotal")
    )


def sale_order_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Matched current sales that disagree with their order on amount, quantity or product."""
    wh = Warehouse(spark, folder)
    s = wh.sales("sale_id", "order_id", "net_revenue", "quantity_sold", "product_id").select(
        "sale_id", "order_id", F.col("net_revenue").alias("sale_net_revenue"),
        F.col("quantity_sold").alias("sale_quantity"), F.col("product_id").alias("sale_product_id"),
    )
    o = wh.orders("order_id", "subtotal", "quantity", "product_id").select(
        "order_id", F.col("subtotal").alias("order_subtotal"), F.col("quantity").alias("order_quantity"),
        F.col("product_id").alias("order_product_id"),
    )
    differs = (
        ~F.col("sale_net_revenue").eqNullSafe(F.col("order_subtotal"))
        | ~F.col("sale_quantity").eqNullSafe(F.col("order_quantity"))
        | ~F.col("sale_product_id").eqNullSafe(F.col("order_product_id"))
    )
    return s.join(o, "order_id").where(differs).select(
        "sale_id", "order_id", "sale_net_revenue", "order_subtotal", "sale_quantity",
        "order_quantity", "sale_product_id", "order_product_id",
    )


def _order_employee_text(df: DataFrame) -> Column:
    return df["employee_id"].cast(StringType())


def employees_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees whose id (exact text) appears on no current order."""
    wh = Warehouse(spark, folder)
    orders = wh.orders("employee_id")
    takers = orders.select(_order_employee_text(orders).alias("employee_id")).where(F.col("employee_id").isNotNull())
    return wh.employees("employee_id", "full_name", "branch_id", "branch_name", "role_name").join(takers, "employee_id", "left_anti").select(
        "employee_id", "full_name", "branch_id", "branch_name", "role_name"
    )


def employee_id_text_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Order employee ids matching no staff id as text, with staff ids differing only by padding."""
    wh = Warehouse(spark, folder)
    per_id = (
        wh.orders("employee_id").where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("order_rows"))
        .withColumn("__text", F.col("employee_id").cast(StringType()))
    )
    staff = wh.employees("employee_id").select(F.col("employee_id").alias("__staff_id"))
    missing = per_id.join(staff, per_id["__text"] == staff["__staff_id"], "left_anti")
    stripped = F.regexp_replace(F.regexp_replace(F.col("__staff_id"), r"^\s+|\s+$", ""), "^0+", "")
    near = staff.select("__staff_id", stripped.alias("__bare"))
    return (
        missing.join(near, missing["__text"] == near["__bare"], "left")
        .groupBy("employee_id", "order_rows")
        .agg(F.array_sort(F.collect_list("__staff_id")).alias("near_matches"))
        .select("employee_id", "near_matches", "order_rows")
    )


def cross_branch_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders taken at a branch other than the handling employee's home branch, per pair."""
    wh = Warehouse(spark, folder)
    o = wh.orders("employee_id", "branch_id", "subtotal")
    staff = wh.employees("employee_id", "branch_id").select(
        F.col("employee_id").alias("__staff_id"), F.col("branch_id").alias("home_branch_id")
    )
    matched = o.join(staff, _order_employee_text(o) == staff["__staff_id"])
    return (
        matched.where(
            F.col("branch_id").isNotNull() & F.col("home_branch_id").isNotNull()
            & (F.col("branch_id") != F.col("home_branch_id"))
        )
        .groupBy(F.col("branch_id").alias("order_branch_id"), "home_branch_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("subtotal").alias("revenue"))
    )


def conflicting_branch_names(spark: SparkSession, folder: str) -> DataFrame:
    """Branch ids whose current orders carry more than one name (NULL counting as one)."""
    o = Warehouse(spark, folder).orders("branch_id", "branch_name").where(F.col("branch_id").isNotNull())
    names = F.count_distinct("branch_name") + F.max(F.col("branch_name").isNull().cast(IntegerType()))
    return (
        o.groupBy("branch_id")
        .agg(
            names.cast(LongType()).alias("name_count"),
            F.array_sort(F.collect_set("branch_name")).alias("names"),
            F.count(F.lit(1)).alias("order_rows"),
        )
        .where(F.col("name_count") > 1)
    )


def conflicting_branch_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Branch names that current orders pair with more than one branch id."""
    o = Warehouse(spark, folder).orders("branch_id", "branch_name").where(F.col("branch_name").isNotNull())
    return (
        o.groupBy("branch_name")
        .agg(
            F.count_distinct("branch_id").alias("id_count"),
            F.array_sort(F.collect_set("branch_id")).alias("branch_ids"),
            F.count(F.lit(1)).alias("order_rows"),
        )
        .where(F.col("id_count") > 1)
    )


def unmatched_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose dimension lookups failed, per fact table and key (always seven rows)."""
    named = ("branch_id", "branch_name", "product_id", "product_name")
    wh = Warehouse(spark, folder, ("order_date", "employee_id", *named), ("sale_date", "branch_id", "product_id"))
    layout = {
        "fact_orders": (wh.joined_orders, ("date_key", "restaurant_key", "employee_key", "menu_item_key")),
        "fact_sales": (wh.joined_sales, ("date_key", "restaurant_key", "menu_item_key")),
    }
    parts = []
    for table, (df, keys) in layout.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.col(k).isNull()).alias(k) for k in keys],
        )
        cells = F.array(*[
            F.struct(F.lit(k).alias("key_column"), F.col(k).alias("unmatched_rows")) for k in keys
        ])
        parts.append(counts.select(F.lit(table).alias("fact_table"), F.inline(cells), "total_rows"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- data health


def _landed(spark: SparkSession, folder: str, spec) -> DataFrame:
    return land_with_source(Warehouse(spark, folder).model(spec.table), spec)


def duplicate_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys landed more than once, with how many distinct versions they carry."""
    parts = []
    for spec in SHEETS:
        rows = data_rows(read_sheet_table(spark, folder, spec), spec)
        # Also the columns that landing drops: two versions may differ only there.
        content = [*spec.column_names, *spec.dropped]
        content.remove("loaded_at")
        parts.append(
            rows.groupBy(F.col(spec.key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(F.struct(*content)).alias("versions"),
            )
            .where(F.col("copies") > 1)
            .select(F.lit(spec.table).alias("table_name"), "key_value", "copies", "versions")
        )
    return reduce(DataFrame.unionByName, parts)


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose date text is present but cannot be read as a date."""
    parts = []
    for spec in SHEETS:
        rows = _landed(spark, folder, spec)
        raw = F.col(spec.date_column)
        parts.append(
            rows.where(raw.isNotNull() & parse_date_text(raw).isNull()).select(
                F.lit(spec.table).alias("table_name"), F.col(spec.key).alias("key_value"),
                "src_file", "src_row", "loaded_at", F.lit(spec.date_column).alias("column_name"),
                raw.alias("raw_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_unparseable_dates(spark: SparkSession, folder: str, target: str) -> int:
    """Write the rows with unreadable dates to a side table and return how many there were."""
    rows = unparseable_dates(spark, folder)
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def unknown_label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Label values left untranslated in the operational store, with their row counts."""
    wh = Warehouse(spark, folder)
    orders = wh.orders("order_status", "payment_method", "channel_name_en")
    sales = wh.sales("payment_method", "channel_name")
    staff = wh.employees("role_name", "shift_name")
    checks = [
        ("ods_orders", orders, "order_status", ORDER_STATUS_VALUES),
        ("ods_orders", orders, "payment_method", PAYMENT_METHOD_VALUES),
        ("ods_orders", orders, "channel_name_en", CHANNEL_VALUES),
        ("ods_sales", sales, "payment_method", PAYMENT_METHOD_VALUES),
        ("ods_sales", sales, "channel_name", CHANNEL_VALUES),
        ("ods_employees", staff, "role_name", ROLE_VALUES),
        ("ods_employees", staff, "shift_name", SHIFT_VALUES),
    ]
    parts = [
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "row_count")
        for table, df, col, values in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet and branch: landed rows, latest load time and latest business date."""
    parts = []
    for spec in SHEETS:
        rows = _landed(spark, folder, spec).withColumn("__day", parse_date_text(spec.date_column))
        parts.append(
            rows.groupBy(F.col("branch_id").cast(LongType()).alias("branch_id"))
            .agg(
                F.count(F.lit(1)).alias("landed_rows"),
                F.max("loaded_at").alias("last_loaded_at"),
                F.max("__day").alias("last_business_date"),
                F.count_if(F.col("__day").isNull()).alias("unparsed_rows"),
            )
            .select(F.lit(spec.sheet).alias("sheet"), "branch_id", "landed_rows", "last_loaded_at",
                    "last_business_date", "unparsed_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def late_first_landings(spark: SparkSession, folder: str, spec, max_days: int = 7) -> DataFrame:
    """Keys whose first landing came more than ``max_days`` after their business date."""
    first = first_per_key(_landed(spark, folder, spec), spec.key)
    day = parse_date_text(spec.date_column)
    late = F.datediff(utc_date("loaded_at"), day)
    return first.select(
        spec.key, day.alias(spec.date_column), F.col("loaded_at").alias("first_loaded_at"), "src_file",
        late.cast(IntegerType()).alias("days_late"),
    ).where(F.col(spec.date_column).isNotNull() & (F.col("days_late") > max_days))


def late_orders(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Orders whose first landing came more than ``max_days`` after the order date."""
    return late_first_landings(spark, folder, ORDERS, max_days)


def late_sales(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Sales whose first landing came more than ``max_days`` after the sale date."""
    return late_first_landings(spark, folder, SALES, max_days)


def delivered_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order revenue against the net revenue of the sales naming those orders.

    Per branch id and month of the order date (NULL when unreadable), over
    current orders whose status is Delivered.  Sales are first reduced to one
    row per order id (an order may be named by several sales), so the join is
    one-to-one on the order id.
    """
    wh = Warehouse(spark, folder)
    sold = wh.sales("order_id", "net_revenue").where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("net_revenue").alias("__net"), F.count(F.lit(1)).alias("__sales"))
    delivered = wh.orders("order_id", "branch_id", "order_date", "subtotal", "order_status").where(
        F.col("order_status") == "Delivered"
    )
    joined = delivered.join(sold, "order_id", "left")
    revenue = F.sum("subtotal")
    net = F.sum("__net")
    return joined.groupBy(
        "branch_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        revenue.alias("delivered_revenue"),
        F.count_if(F.col("__sales").isNotNull()).alias("sold_orders"),
        net.alias("sold_net_revenue"),
        (F.coalesce(revenue, F.lit(0)) - F.coalesce(net, F.lit(0))).cast(DecimalType(21, 2)).alias("revenue_gap"),
    )


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue of orders and sales per month in every layer, and what the marts lack or have too much.

    Landed and current rows count in the month of their own date, facts and marts in
    that of the calendar; rows without such a date form the month NULL.
    """
    wh = Warehouse(
        spark, folder,
        ("order_id", "order_date", "branch_id", "branch_name", "product_id", "product_name", "employee_id", "subtotal",
         "preparation_time_min", "order_status"),
        ("sale_id", "sale_date", "branch_id", "product_id", "gross_revenue", "net_revenue", "production_cost",
         "quantity_sold", "kpi_gross_margin_pct"),
    )
    current_sales = wh.shared_ods_sales
    days = F.broadcast(wh.dim_date.select("date_key", "full_date"))
    subjects = (
        ("orders", wh.stg_orders, wh.shared_ods_orders, wh.joined_orders, "order_date", "subtotal",
         wh.mart_operations.select("full_date", F.col("daily_order_count").alias("rows"), F.col("daily_revenue").alias("money"))),
        ("sales", wh.stg_sales, current_sales, wh.joined_sales, "sale_date", "net_revenue",
         wh.mart_sales.select(F.make_date("year", "month_number", F.lit(1)).alias("full_date"),
                              F.col("monthly_transaction_count").alias("rows"), F.col("monthly_net_revenue").alias("money"))),
    )
    counts, sums = [f"{x}_rows" for x in ("staging", "ods", "fact", "mart")], [f"{x}_revenue" for x in ("ods", "fact", "mart")]
    parts = []
    for subject, landed, current, facts, date, money, mart in subjects:
        one = F.lit(1).alias("rows")
        layers = {
            "staging": landed.select(parse_date_text(date).alias("full_date"), one, F.lit(None).alias("money")),
            "ods": current.select(F.col(date).alias("full_date"), one, F.col(money).alias("money")),
            "fact": facts.join(days, "date_key", "left").select("full_date", one, F.col(money).alias("money")),
            "mart": mart,
        }
        parts += [
            rows.groupBy(F.trunc("full_date", "month").alias("month")).agg(F.sum("rows").alias("rows"), F.sum("money").alias("money"))
            .select(
                F.lit(subject).alias("subject"), "month",
                *[(F.col("rows") if c == f"{layer}_rows" else F.lit(0)).cast("long").alias(c) for c in counts],
                *[(F.col("money") if c == f"{layer}_revenue" else F.lit(0)).cast("decimal(20,2)").alias(c) for c in sums],
            )
            for layer, rows in layers.items()
        ]
    total = reduce(DataFrame.union, parts).groupBy("subject", "month").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in sums],
    )
    return total.withColumn("revenue_gap", (F.col("mart_revenue") - F.col("ods_revenue")).cast("decimal(20,2)"))


def validate_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: missing keys, unreadable dates, unknown statuses and repeated ids."""
    return delivery_report(Warehouse(spark, folder).order_sheet)


# ---------------------------------------------------------------- staff


def staff_kpi_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Absence, rating, productivity and attendance KPIs of current staff per branch."""
    e = Warehouse(spark, folder).employees(
        "branch_id", "annual_absence_days", "customer_rating", "kpi_productivity", "kpi_satisfaction", "kpi_attendance_pct"
    )
    return e.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("annual_absence_days").alias("total_absence_days"),
        rounded_mean("customer_rating", 4, 7).alias("avg_customer_rating"),
        rounded_mean("kpi_productivity", 2, 14).alias("avg_kpi_productivity"),
        rounded_mean("kpi_satisfaction", 4, 7).alias("avg_kpi_satisfaction"),
        rounded_mean("kpi_attendance_pct", 2, 9).alias("avg_kpi_attendance_pct"),
    )


def employee_roster_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and mean base salary per branch, role and shift of current staff."""
    e = Warehouse(spark, folder).employees("branch_id", "branch_name", "role_name", "shift_name", "base_salary")
    return e.groupBy("branch_id", "branch_name", "role_name", "shift_name").agg(
        F.count(F.lit(1)).alias("headcount"),
        rounded_mean("base_salary", 2, 14).alias("avg_base_salary"),
    )


# ---------------------------------------------------------------- sales and operations reports


def _orders_with(wh: Warehouse, *dims: str) -> DataFrame:
    f = wh.joined_orders
    if "date" in dims:
        f = f.join(F.broadcast(wh.dim_date.select("date_key", "full_date", "year", "month_number",
                                                  "is_weekend")), "date_key", "left")
    if "branch" in dims:
        f = f.join(broadcast_if_small(wh.dim_restaurant.select("restaurant_key", "branch_name")),
                   "restaurant_key", "left")
    return f


def _sales_with(wh: Warehouse, *dims: str) -> DataFrame:
    f = wh.joined_sales
    if "date" in dims:
        f = f.join(F.broadcast(wh.dim_date.select("date_key", "year", "month_number")), "date_key", "left")
    if "branch" in dims:
        f = f.join(broadcast_if_small(wh.dim_restaurant.select("restaurant_key", "branch_name")),
                   "restaurant_key", "left")
    if "menu" in dims:
        f = f.join(broadcast_if_small(wh.dim_menu_item.select("menu_item_key", "product_name",
                                                              "product_category")),
                   "menu_item_key", "left")
    return f


def product_sales_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and net revenue per branch name and product over all sales."""
    s = _sales_with(Warehouse(spark, folder), "branch", "menu")
    return s.groupBy("branch_name", "product_name", "product_category").agg(
        F.sum("quantity_sold").alias("total_quantity_sold"),
        F.sum("net_revenue").alias("total_product_revenue"),
    )


def product_rank_in_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Unique position of every product within its branch name by net revenue."""
    p = product_sales_by_branch(spark, folder)
    w = Window.partitionBy("branch_name").orderBy(
        F.col("total_product_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first(),
        F.col("product_category").asc_nulls_first(),
    )
    return p.withColumn("product_rank_in_branch", F.row_number().over(w))


def top_products_by_branch(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by net revenue in each branch name."""
    return product_rank_in_branch(spark, folder).where(F.col("product_rank_in_branch") <= k)


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and mean preparation time per channel per month."""
    f = _orders_with(Warehouse(spark, folder), "date")
    return f.groupBy("year", "month_number", "channel_name").agg(
        F.count("order_id").alias("order_count"),
        F.sum("subtotal").alias("total_revenue"),
        F.avg(F.col("preparation_time_min").cast(DecimalType(20, 0))).alias("avg_prep_time"),
    )


def channel_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Channels ranked within each month by order count (ties share, gaps follow)."""
    w = Window.partitionBy("year", "month_number").orderBy(F.col("order_count").desc())
    return channel_performance(spark, folder).withColumn("channel_rank", F.rank().over(w))


def category_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, quantity and sales per menu category per month, with its share of the month."""
    f = _sales_with(Warehouse(spark, folder), "date", "menu")
    m = f.groupBy("year", "month_number", "product_category").agg(
        F.sum("net_revenue").alias("monthly_net_revenue"),
        F.sum("quantity_sold").alias("monthly_quantity_sold"),
        F.count("sale_id").alias("monthly_transaction_count"),
    )
    month_total = F.sum("monthly_net_revenue").over(Window.partitionBy("year", "month_number"))
    return m.withColumn(
        "category_share_pct", money_percent_of(F.col("monthly_net_revenue"), month_total)
    )


def branch_monthly_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders cancelled per branch name per month."""
    f = _orders_with(Warehouse(spark, folder), "date", "branch")
    orders = F.count("order_id")
    cancelled = F.count_if(F.col("order_status") == "Cancelled")
    return f.groupBy("branch_name", "year", "month_number").agg(
        orders.alias("order_count"),
        cancelled.alias("cancelled_orders"),
        percent_of(cancelled, orders).alias("cancellation_rate_pct"),
    )


def monthly_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per branch name, month and order status."""
    f = _orders_with(Warehouse(spark, folder), "date", "branch")
    return f.groupBy("branch_name", "year", "month_number", "order_status").agg(
        F.count("order_id").alias("order_count"), F.sum("subtotal").alias("revenue")
    )


def weekday_weekend_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order volume on weekend versus weekday days per branch name."""
    f = _orders_with(Warehouse(spark, folder), "date", "branch").where(F.col("date_key").isNotNull())
    days = F.count_distinct("full_date")
    orders = F.count("order_id")
    per_day = F.round(F.try_divide(orders.cast(DecimalType(20, 0)), days.cast(DecimalType(20, 0))), 2)
    return f.groupBy("branch_name", "is_weekend").agg(
        days.alias("active_days"), orders.alias("order_count"),
        per_day.cast(DecimalType(20, 2)).alias("avg_orders_per_day"),
    )


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and share of orders per payment method per month."""
    f = _orders_with(Warehouse(spark, folder), "date")
    m = f.groupBy("year", "month_number", "payment_method").agg(
        F.count("order_id").alias("order_count"), F.sum("subtotal").alias("revenue")
    )
    month_total = F.sum("order_count").over(Window.partitionBy("year", "month_number"))
    return m.withColumn("share_pct", percent_of(F.col("order_count"), month_total))


# ---------------------------------------------------------------- approximate dashboards


def _current_dated(spark: SparkSession, folder: str) -> DataFrame:
    o = Warehouse(spark, folder).orders("branch_id", "order_date", "preparation_time_min", "subtotal")
    return o.withColumns({
        "__year": F.year("order_date"), "__month": F.month("order_date"),
    })


def approx_prep_time_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile preparation minutes per branch and month."""
    o = _current_dated(spark, folder).where(
        F.col("order_date").isNotNull() & F.col("preparation_time_min").isNotNull()
    )
    q = F.percentile_approx("preparation_time_min", [0.5, 0.9], accuracy)
    return (
        o.groupBy("branch_id", F.col("__year").alias("year"), F.col("__month").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("__q"))
        .select("branch_id", "year", "month", "order_count",
                F.col("__q")[0].alias("median_prep_min"), F.col("__q")[1].alias("p90_prep_min"))
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of order value per branch and year, cancelled orders included."""
    o = _current_dated(spark, folder).where(F.col("subtotal").isNotNull())
    q = F.percentile_approx("subtotal", [0.25, 0.5, 0.75], accuracy)
    return (
        o.groupBy("branch_id", F.col("__year").alias("year"))
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("__q"))
        .select("branch_id", "year", "order_count", F.col("__q")[0].alias("p25"),
                F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"))
    )


def approx_distinct_orders(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct order ids landed per branch and month, across repeats and re-deliveries.

    Uses a mergeable HLL sketch per group: small groups are counted exactly
    (the sketch keeps a list of hashes until it fills), large ones with a
    relative standard error of about 1.04 / sqrt(2 ** lg_config_k), 0.8% by
    default, so the 5% bound sits beyond six standard errors.  No distinct ids
    are shuffled, only one fixed-size sketch per group and partition.
    """
    rows = _landed(spark, folder, ORDERS).withColumn("__day", parse_date_text("order_date"))
    return rows.groupBy(
        F.col("branch_id").cast(LongType()).alias("branch_id"),
        F.year("__day").alias("year"), F.month("__day").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).cast("double")
        .alias("distinct_orders_est"),
    )

