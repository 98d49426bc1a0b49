"""How reported months change after the fact, as late orders and status updates land.

Every order version is an entry in a change log with two months: the one it is
ordered in and the one it becomes known in.  A version adds its order and
revenue when it lands and takes them back when the next version of the order
lands.  Adding up the log gives every past state of the report, so no month is
ever computed again from its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.dates import utc_date
from comanda.operators.current import latest_per_key
from comanda.plans.ods import order_columns
from comanda.sources.sheets import ORDERS, land_with_source, read_sheet_table

MONEY = "decimal(20,2)"


def report_changes(order_sheet: DataFrame) -> DataFrame:
    """``order_month``, ``report_month`` and what landed in it: ``order_change``, ``revenue_change``.

    An order dated after the month it lands in counts from its own month on.
    """
    rows = order_columns(land_with_source(order_sheet, ORDERS), "src_file", "src_row")
    landed = F.trunc(utc_date("loaded_at"), "month")
    versions = latest_per_key(
        rows.select("order_id", "order_date", "order_status", "subtotal", "loaded_at", "src_file", "src_row",
                    landed.alias("landed_month")),
        ["order_id", "landed_month"],
    )
    revenue = F.when(F.col("order_status") == "Delivered", F.col("subtotal"))
    # An order has one entry for each month in which it landed.
    replaced = F.lead("landed_month").over(Window.partitionBy("order_id").orderBy("landed_month"))
    entries = versions.select(
        F.trunc("order_date", "month").alias("order_month"), "landed_month", replaced.alias("replaced_month"),
        F.coalesce(revenue, F.lit(0)).alias("revenue"),
    ).where("order_month IS NOT NULL")

    def entry(month: str, sign: int):
        return F.struct(
            F.greatest("order_month", month).alias("report_month"), F.lit(sign).alias("orders"),
            (F.lit(sign) * F.col("revenue")).cast(MONEY).alias("revenue"), F.col(month).isNotNull().alias("happened"),
        )

    log = entries.select("order_month", F.explode(F.array(entry("landed_month", 1), entry("replaced_month", -1))).alias("e"))
    return log.where("e.happened").groupBy("order_month", "e.report_month").agg(
        F.sum("e.orders").alias("order_change"), F.sum("e.revenue").cast(MONEY).alias("revenue_change")
    )


def restated_months(changes: DataFrame, last_month) -> DataFrame:
    """The report of every month up to ``last_month`` as it stood in each month since."""
    start = changes.groupBy("order_month").agg(F.min("report_month").alias("first")).where(F.col("first") <= last_month)
    months = start.select(
        "order_month", F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    )
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    known = months.join(changes, ["order_month", "report_month"], "left").na.fill(0)
    return known.select(
        "order_month", "report_month", F.sum("order_change").over(so_far).alias("order_count"),
        F.sum("revenue_change").over(so_far).cast(MONEY).alias("delivered_revenue"),
        F.col("revenue_change").cast(MONEY).alias("revenue_change"),
    ).where("order_count > 0")


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and delivered revenue of each month, as reported in every later month."""
    sheet = read_sheet_table(spark, folder, ORDERS)
    landed = sheet.where("src_row > 1 AND order_id IS NOT NULL")
    last = landed.agg(F.max(F.trunc(utc_date("loaded_at"), "month"))).first()[0]
    return restated_months(report_changes(sheet), F.lit(last).cast("date"))
