"""Star-schema dimensions and facts.

Surrogate keys are dense 1..N numbers computed by the distributed numbering
operator, so no step funnels a growing table through one task.  Facts are
left-joined to every matching dimension row: a failed lookup leaves a NULL
key and a duplicated natural key repeats the fact, as the model defines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from comanda.operators.current import TASK_ROWS
from comanda.operators.dimension import broadcast_if_small
from comanda.operators.numbering import number_rows
from comanda.operators.session import bounded_tasks

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
VALID_FROM = dt.date(2022, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

# Menu category keywords, searched in this order in the lower-cased product
# name; the first hit wins and anything else is Other.
CATEGORY_KEYWORDS = (
    ("burger", "Burger"),
    ("combo", "Combo"),
    ("drink", "Drink"),
    ("fries", "Sides"),
    ("chicken", "Chicken"),
    ("salad", "Salad"),
    ("dessert", "Dessert"),
)


def build_dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    dow = F.dayofweek("full_date")
    return d.select(
        F.date_format("full_date", "yyyyMMdd").cast(LongType()).alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week_number"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter("full_date").cast(StringType())).alias("quarter_name"),
        F.year("full_date").alias("year"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.when(~dow.isin(1, 7), 1).otherwise(0).alias("is_weekday"),
    )


def _validity(valid_from: dt.date = VALID_FROM):
    return [
        F.lit(valid_from).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(1).cast(IntegerType()).alias("is_current"),
    ]


def build_dim_restaurant(ods_orders: DataFrame) -> DataFrame:
    """Distinct (branch_id, branch_name) pairs of current orders, keyed 1..N."""
    pairs = ods_orders.select("branch_id", "branch_name").distinct()
    keyed = number_rows(
        pairs, [F.col("branch_id").asc_nulls_first(), F.col("branch_name").asc_nulls_first()],
        "restaurant_key",
    )
    return keyed.select("restaurant_key", "branch_id", "branch_name", *_validity())


def build_dim_employee(ods_employees: DataFrame) -> DataFrame:
    """One row per operational employee, keyed 1..N by employee id as text."""
    cols = [
        "employee_id", "first_name", "last_name", "full_name", "branch_id", "branch_name",
        "role_id", "role_name", "shift_id", "shift_name", "hire_date", "base_salary",
        "years_experience",
    ]
    keyed = number_rows(
        ods_employees.select(*cols), [F.col("employee_id").asc_nulls_first()], "employee_key"
    )
    return keyed.select("employee_key", *cols, *_validity())


def product_category(name_col) -> F.Column:
    """Keyword category of a product name; NULL and unmatched names are Other."""
    lowered = F.lower(name_col)
    out = None
    for word, label in CATEGORY_KEYWORDS:
        cond = lowered.contains(word)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise("Other")


def build_dim_menu_item(ods_orders: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name) pairs of current orders with a category."""
    pairs = ods_orders.select("product_id", "product_name").distinct()
    keyed = number_rows(
        pairs, [F.col("product_id").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        "menu_item_key",
    )
    return keyed.select(
        "menu_item_key", "product_id", "product_name",
        product_category(F.col("product_name")).alias("product_category"),
        F.lit(1).cast(IntegerType()).alias("is_available"),
    )


def _date_lookup(dim_date: DataFrame) -> DataFrame:
    # The calendar is bounded by its date range, so it is always broadcast.
    return F.broadcast(dim_date.select(F.col("full_date").alias("__day"), "date_key"))


def _present(rows: DataFrame, derived: dict[str, tuple[F.Column, Sequence[str]]], *names: str) -> list[F.Column]:
    """The named columns for which ``rows`` has what they are made from."""
    found = []
    for name in names:
        column, sources = derived.get(name, (F.col(name), (name,)))
        if set(sources) <= set(rows.columns):
            found.append(column.alias(name))
    return found


def join_orders(
    ods_orders: DataFrame,
    dim_date: DataFrame,
    dim_restaurant: DataFrame,
    dim_employee: DataFrame,
    dim_menu_item: DataFrame,
) -> DataFrame:
    """Each operational order with its date, branch, employee and menu keys, not numbered itself.

    Columns that ``ods_orders`` was read without are left out.
    """
    restaurants = broadcast_if_small(
        dim_restaurant.where(F.col("is_current") == 1).select(
            F.col("branch_id").alias("__branch"), "restaurant_key"
        )
    )
    employees = broadcast_if_small(
        dim_employee.where(F.col("is_current") == 1).select(
            F.col("employee_id").alias("__employee"), "employee_key"
        )
    )
    menu = broadcast_if_small(
        dim_menu_item.select(F.col("product_id").alias("__product"), "menu_item_key")
    )
    dates = _date_lookup(dim_date)
    o = ods_orders
    joined = (
        o.join(dates, o["order_date"] == dates["__day"], "left")
        .join(restaurants, o["branch_id"] == restaurants["__branch"], "left")
        .join(employees, o["employee_id"].cast(StringType()) == employees["__employee"], "left")
        .join(menu, o["product_id"] == menu["__product"], "left")
    )
    discount = F.round(
        F.col("unit_price") * F.col("quantity").cast(DecimalType(20, 0)) * F.col("discount_pct")
        * F.lit(0.01).cast(DecimalType(3, 2)),
        2,
    ).try_cast(DecimalType(10, 2))
    derived = {
        "discount_amount": (discount, ("unit_price", "quantity", "discount_pct")),
        "channel_name": (F.col("channel_name_en"), ("channel_name_en",)),
    }
    return joined.select("date_key", "restaurant_key", "employee_key", "menu_item_key", *_present(
        o, derived, "order_id", "quantity", "unit_price", "discount_pct", "discount_amount", "subtotal",
        "preparation_time_min", "kpi_avg_ticket", "kpi_service_time_min", "kpi_cancellation_rate",
        "order_status", "payment_method", "channel_name", "loaded_at",
    ))


def _number_facts(facts: DataFrame, order_by: Sequence[F.Column], name: str) -> DataFrame:
    # Facts are made from stored rows, so counting them reads little more than their keys.
    tasks = bounded_tasks(facts.sparkSession, facts.count(), TASK_ROWS)
    return number_rows(facts, order_by, name, partitions=tasks)


def number_orders(facts: DataFrame) -> DataFrame:
    """The order fact: joined orders with a surrogate key of their own."""
    # Equal order ids (an order repeated by duplicated dimension rows) are ordered by their keys.
    ties = [F.col(c).asc_nulls_first() for c in ("restaurant_key", "employee_key", "menu_item_key")]
    return _number_facts(facts, [F.col("order_id").asc_nulls_first(), *ties], "order_key")


def gross_profit() -> F.Column:
    """Net revenue minus production cost, rounded to cents; NULL if either is NULL."""
    return F.round(F.col("net_revenue") - F.col("production_cost"), 2).try_cast(DecimalType(10, 2))


def build_fact_orders(
    ods_orders: DataFrame,
    dim_date: DataFrame,
    dim_restaurant: DataFrame,
    dim_employee: DataFrame,
    dim_menu_item: DataFrame,
) -> DataFrame:
    """Each operational order with its date, branch, employee and menu surrogate keys."""
    return number_orders(join_orders(ods_orders, dim_date, dim_restaurant, dim_employee, dim_menu_item))


def join_sales(
    ods_sales: DataFrame, dim_date: DataFrame, dim_restaurant: DataFrame, dim_menu_item: DataFrame
) -> DataFrame:
    """Each operational sale with its date, branch and menu keys and gross profit, not numbered itself.

    Columns that ``ods_sales`` was read without are left out.
    """
    restaurants = broadcast_if_small(
        dim_restaurant.where(F.col("is_current") == 1).select(
            F.col("branch_id").alias("__branch"), "restaurant_key"
        )
    )
    menu = broadcast_if_small(
        dim_menu_item.select(F.col("product_id").alias("__product"), "menu_item_key")
    )
    dates = _date_lookup(dim_date)
    s = ods_sales
    joined = (
        s.join(dates, s["sale_date"] == dates["__day"], "left")
        .join(restaurants, s["branch_id"] == restaurants["__branch"], "left")
        .join(menu, s["product_id"] == menu["__product"], "left")
    )
    derived = {"gross_profit": (gross_profit(), ("net_revenue", "production_cost"))}
    return joined.select("date_key", "restaurant_key", "menu_item_key", *_present(
        s, derived, "sale_id", "order_id", "quantity_sold", "unit_price", "discount_pct", "gross_revenue",
        "net_revenue", "production_cost", "gross_profit", "kpi_gross_margin_pct", "kpi_net_revenue",
        "kpi_avg_ticket", "payment_method", "channel_name", "loaded_at",
    ))


def number_sales(facts: DataFrame) -> DataFrame:
    """The sale fact: joined sales with a surrogate key of their own."""
    ties = [F.col(c).asc_nulls_first() for c in ("restaurant_key", "menu_item_key")]
    return _number_facts(facts, [F.col("sale_id").asc_nulls_first(), *ties], "sale_key")


def build_fact_sales(
    ods_sales: DataFrame, dim_date: DataFrame, dim_restaurant: DataFrame, dim_menu_item: DataFrame
) -> DataFrame:
    """Each operational sale with its date, branch and menu surrogate keys and gross profit."""
    return number_sales(join_sales(ods_sales, dim_date, dim_restaurant, dim_menu_item))
