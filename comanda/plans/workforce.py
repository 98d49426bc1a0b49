"""Staff over time: turnover between snapshots, and what branches earn after wages.

All staff rows loaded on one day (UTC) are one snapshot of who was employed.
Branches are ids; a missing branch is a branch like any other.
"""

from __future__ import annotations

import bisect
import calendar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.dates import utc_date
from comanda.functions.numeric import percent_of
from comanda.operators.current import DELIVERY_ORDER, latest_per_key
from comanda.operators.session import stored
from comanda.plans.warehouse import Warehouse
from comanda.sources.sheets import STAFF, land_with_source, read_sheet_table

MONEY = "decimal(20,2)"


def snapshot_staff(staff_sheet: DataFrame, employee: Column) -> DataFrame:
    """``employee``, ``snapshot_date``, ``branch_id`` and ``base_salary``: each snapshot's last row of every employee."""
    rows = land_with_source(staff_sheet, STAFF).select(
        employee.alias("employee"), utc_date("loaded_at").alias("snapshot_date"),
        F.col("branch_id").cast("long").alias("branch_id"), "base_salary", *DELIVERY_ORDER,
    )
    return latest_per_key(rows, ["employee", "snapshot_date"]).drop(*DELIVERY_ORDER)


def turnover(staff: DataFrame) -> DataFrame:
    """Joiners, leavers and moves per snapshot and branch, from one row per employee and snapshot.

    Everyone is compared with the snapshot before, in which they may be missing.
    """
    staff = stored(staff.select("employee", "snapshot_date", "branch_id"), "staff-by-snapshot")
    dates = staff.select("snapshot_date").distinct()
    # One row per snapshot, so a single task is enough for their order.
    following = dates.select(
        F.col("snapshot_date").alias("earlier"), F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("snapshot_date")
    )
    before = staff.withColumnsRenamed({"snapshot_date": "earlier", "branch_id": "old_branch"}).join(
        F.broadcast(following.where("snapshot_date IS NOT NULL")), "earlier"
    )
    both = staff.withColumn("now", F.lit(True)).join(
        before.select("employee", "snapshot_date", "old_branch", F.lit(True).alias("then")), ["employee", "snapshot_date"], "full"
    )
    stayed = F.col("now").isNotNull() & F.col("then").isNotNull()
    moved = stayed & ~F.col("branch_id").eqNullSafe(F.col("old_branch"))
    counts = ("headcount", "joined", "moved_in", "previous", "departed", "moved_out")

    def seen_from(branch: str, present: str, **conditions: Column) -> DataFrame:
        return both.where(F.col(present)).groupBy("snapshot_date", F.col(branch).alias("branch_id")).agg(*[
            (F.count_if(conditions[c]) if c in conditions else F.lit(0).cast("long")).alias(c) for c in counts
        ])

    here = seen_from("branch_id", "now", headcount=F.lit(True), joined=F.col("then").isNull(), moved_in=moved)
    gone = seen_from("old_branch", "then", previous=F.lit(True), departed=F.col("now").isNull(), moved_out=moved)
    total = here.union(gone).groupBy("snapshot_date", "branch_id").agg(*[F.sum(c).alias(c) for c in counts])
    compared = following.where("snapshot_date IS NOT NULL").select("snapshot_date", F.lit(True).alias("compared"))
    known = lambda c: F.when(F.col("compared"), c)
    return total.join(F.broadcast(compared), "snapshot_date", "left").select(
        "snapshot_date", "branch_id", "headcount", *[known(F.col(c)).alias(c) for c in ("joined", "departed", "moved_in", "moved_out")],
        known(percent_of(F.col("departed"), F.col("previous"))).cast("decimal(9,2)").alias("turnover_pct"),
    )


def staff_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover between staff snapshots per branch; ids that differ only by padding are one employee."""
    bare = F.regexp_replace(F.regexp_replace("employee_id", r"^\s+|\s+$", ""), "^0+", "")
    return turnover(snapshot_staff(read_sheet_table(spark, folder, STAFF), bare))


def branch_profit(sales: DataFrame, staff: DataFrame) -> DataFrame:
    """Monthly revenue and gross profit per branch, less the wages of the staff employed then.

    The staff of a month is that of the latest snapshot up to its last day; before
    the first snapshot nothing is known about it.  Only months with sales count.
    """
    spark = sales.sparkSession
    earned = stored(
        sales.where("sale_date IS NOT NULL").groupBy(F.trunc("sale_date", "month").alias("month"), "branch_id").agg(
            F.sum("net_revenue").alias("net_revenue"), F.sum(F.expr("net_revenue - production_cost")).alias("gross_profit")
        ),
        "monthly-sales",
    )
    paid = stored(
        staff.groupBy("snapshot_date", "branch_id").agg(F.count(F.lit(1)).alias("headcount"), F.sum("base_salary").alias("wages")),
        "snapshot-wages",
    )
    # One entry per month and per snapshot.
    months = sorted(r[0] for r in earned.select("month").distinct().collect())
    dates = sorted(r[0] for r in paid.select("snapshot_date").distinct().collect())
    latest = []
    for month in months:
        last_day = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        known = bisect.bisect_right(dates, last_day)
        latest.append((month, dates[known - 1] if known else None))
    employed = F.broadcast(spark.createDataFrame(latest, "month date, snapshot_date date"))
    wages = paid.join(employed.where("snapshot_date IS NOT NULL"), "snapshot_date")
    columns = ("net_revenue", "gross_profit", "headcount", "wages")
    parts = [
        df.select("month", "branch_id", *[F.col(c) if c in df.columns else F.lit(None).cast("decimal(20,2)").alias(c) for c in columns])
        for df in (earned, wages)
    ]
    total = reduce(DataFrame.union, parts).groupBy("month", "branch_id").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long" if c == "headcount" else MONEY).alias(c) for c in columns
    ])
    known = lambda c: F.when(F.col("snapshot_date").isNotNull(), c)
    return total.join(employed, "month").select(
        "month", "branch_id", "net_revenue", "gross_profit", known(F.col("headcount")).alias("headcount"),
        known(F.col("wages")).alias("wages"), known((F.col("gross_profit") - F.col("wages")).cast(MONEY)).alias("operating_profit"),
    )


def branch_profit_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly operating profit of every branch from current sales and staff snapshots."""
    sales = Warehouse(spark, folder).sales("sale_date", "branch_id", "net_revenue", "production_cost")
    return branch_profit(sales, snapshot_staff(read_sheet_table(spark, folder, STAFF), F.col("employee_id")))
