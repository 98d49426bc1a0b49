"""Type-2 history of employees and branches.

Versions cover ``[valid_from, valid_to)``; open versions end on 9999-12-31 and
are current.  The batch builders derive the whole history in one set-based
pass (a window per employee over their snapshots, which number a handful);
``apply_employee_snapshot`` applies one more snapshot to a stored history,
keeping existing surrogate keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from comanda.functions.dates import utc_date
from comanda.functions.labels import fold_label
from comanda.operators.as_of import as_of_join
from comanda.operators.current import DELIVERY_ORDER, latest_per_key
from comanda.operators.numbering import number_rows
from comanda.operators.session import stored
from comanda.plans.dimensions import OPEN_END
from comanda.plans.ods import employee_columns
from comanda.plans.warehouse import Warehouse
from comanda.sources.sheets import STAFF, land_with_source, read_sheet_table

TRACKED = ("branch_id", "branch_name", "role_name", "shift_name", "base_salary", "full_name")
HISTORY_COLUMNS = (
    "employee_key", "employee_id", "full_name", "branch_id", "branch_name", "role_name",
    "shift_name", "base_salary", "valid_from", "valid_to", "is_current",
)

HISTORY_SCHEMA = (
    "employee_key bigint, employee_id string, full_name string, branch_id bigint, branch_name string, "
    "role_name string, shift_name string, base_salary decimal(10,2), valid_from date, valid_to date, is_current int"
)


def _same(cols, left: str | None = None, right: str | None = None) -> Column:
    """All columns equal, NULL equal to NULL."""
    def ref(prefix, c):
        return F.col(f"{prefix}.{c}") if prefix else F.col(c)
    return reduce(lambda a, b: a & b, [ref(left, c).eqNullSafe(ref(right, c)) for c in cols])


def staff_snapshots(staff_sheet: DataFrame) -> DataFrame:
    """One cleaned row per employee and snapshot; all rows loaded on one day (UTC) are one snapshot."""
    rows = employee_columns(land_with_source(staff_sheet, STAFF), "src_file", "src_row")
    dated = rows.select("employee_id", *TRACKED, *DELIVERY_ORDER, utc_date("loaded_at").alias("snapshot_date"))
    return latest_per_key(dated, ["employee_id", "snapshot_date"]).drop(*DELIVERY_ORDER)


def employee_history(snapshots: DataFrame) -> DataFrame:
    """Full type-2 history from every snapshot, applied in date order."""
    by_date = Window.partitionBy("employee_id").orderBy("snapshot_date")
    unchanged = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_date)) for c in TRACKED])
    starts = snapshots.withColumn(
        "__changed", (F.row_number().over(by_date) == 1) | ~unchanged
    ).where("__changed")
    nxt = F.lead("snapshot_date").over(by_date)
    history = starts.select(
        "employee_id", "full_name", "branch_id", "branch_name", "role_name", "shift_name",
        "base_salary", F.col("snapshot_date").alias("valid_from"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("valid_to"),
        F.when(nxt.isNull(), 1).otherwise(0).cast(IntegerType()).alias("is_current"),
    )
    keyed = number_rows(history, [F.col("valid_from").asc(), F.col("employee_id").asc()], "employee_key")
    return keyed.select(*HISTORY_COLUMNS)


def scd2_employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 employee history from all staff snapshots in ``folder``."""
    return employee_history(staff_snapshots(read_sheet_table(spark, folder, STAFF)))


def _before(history: DataFrame, day: Column) -> DataFrame:
    """The history as it was before any change of ``day``."""
    open_again = F.col("valid_to") >= day
    return history.where(F.col("valid_from") < day).withColumns({
        "valid_to": F.when(open_again, F.lit(OPEN_END)).otherwise(F.col("valid_to")),
        "is_current": F.when(open_again, 1).otherwise(0).cast(IntegerType()),
    })


def apply_employee_snapshot(history: DataFrame | None, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply one day's snapshot (one row per employee_id) to a stored history.

    New employees open a version; a changed tracked value closes the open
    version at ``as_of`` and opens a new one; employees missing from the
    snapshot stay open.  What the history already holds of that day is replaced,
    so a snapshot may be applied again, also with rows that arrived later that
    day.  Versions keep their keys and new ones are numbered after the largest
    one, by employee id.  A snapshot older than the last change changes nothing.
    """
    snap = snapshot.select("employee_id", *TRACKED)
    day = F.lit(as_of).cast(DateType())
    if history is None:
        history = snapshot.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    last, top = history.agg(F.max("valid_from"), F.max("employee_key")).first()
    if last is not None and as_of < last:
        return history
    earlier = _before(history, day)
    o, s = earlier.where("is_current = 1").alias("o"), snap.alias("s")
    joined = o.join(s, F.col("o.employee_id") == F.col("s.employee_id"), "full_outer")
    changed = F.col("o.employee_id").isNull() | ~_same(TRACKED, "o", "s")
    known, listed = F.col("o.employee_id").isNotNull(), F.col("s.employee_id").isNotNull()
    kept = joined.where(known & (~listed | ~changed)).select("o.*")
    closing = joined.where(known & listed & changed).select("o.*").withColumns({
        "valid_to": day, "is_current": F.lit(0).cast(IntegerType()),
    })
    opening = joined.where(listed & changed).select("s.*").withColumns({
        "valid_from": day, "valid_to": F.lit(OPEN_END), "is_current": F.lit(1).cast(IntegerType()),
    })
    numbered = history.where(F.col("valid_from") == day).select("employee_id", "employee_key")
    again = opening.join(numbered, "employee_id")
    new = number_rows(opening.join(numbered, "employee_id", "left_anti"), [F.col("employee_id").asc()], "__n")
    new = new.withColumn("employee_key", F.col("__n") + F.lit(top or 0))
    parts = [earlier.where("is_current = 0"), kept, closing, again, new]
    return reduce(DataFrame.unionByName, [p.select(*HISTORY_COLUMNS) for p in parts])


def update_employee_history(spark: SparkSession, staff_sheet: DataFrame, previous: str | None, target: str) -> DataFrame:
    """Apply the snapshots in ``staff_sheet`` to the history at ``previous`` and write it to ``target``.

    ``target`` must be a new location: readers of the previous history are not
    disturbed, and a run that stops part-way can simply be repeated.  The result
    serves fact lookups like the employee dimension; only its current rows match.
    """
    history = spark.read.parquet(previous) if previous else None
    snapshots = stored(staff_snapshots(staff_sheet), "staff-snapshots")
    # One entry per day on which staff was delivered.
    for row in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        snapshot = snapshots.where(F.col("snapshot_date") == F.lit(row[0]))
        history = stored(apply_employee_snapshot(history, snapshot, row[0]), "employee-history")
    if history is None:
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    history.write.mode("error").parquet(target)
    return spark.read.parquet(target)


def orders_with_staff(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the version of its employee that was valid on the order's date."""
    versions = history.select(
        F.col("employee_id").alias("__employee"), "valid_from", "valid_to", "employee_key",
        F.col("branch_id").alias("staff_branch_id"), F.col("branch_name").alias("staff_branch_name"),
        "role_name", "shift_name",
    )
    taken = ["employee_key", "staff_branch_id", "staff_branch_name", "role_name", "shift_name"]
    matched = as_of_join(
        orders.withColumn("__employee", F.col("employee_id").cast("string")), versions,
        "__employee", "order_date", "valid_from", "valid_to", taken,
    )
    return matched.select(*orders.columns, *taken)


def fact_orders_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders tied to the branch, role and shift their employee had that day."""
    orders = Warehouse(spark, folder).orders(
        "order_id", "order_date", "branch_id", "employee_id", "subtotal", "order_status"
    )
    return orders_with_staff(orders, scd2_employee_history(spark, folder))


def branch_history(ods_orders: DataFrame) -> DataFrame:
    """Type-2 history of branch names along the business calendar of current orders.

    For each branch and order date the name carried by most orders counts
    (ties go to the greatest name).  A new version starts on the first date
    whose name differs from the previous date's, comparing names without case,
    accents or surrounding spaces so spelling variants do not open versions.
    """
    named = ods_orders.where(
        F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull() & F.col("order_date").isNotNull()
    )
    counts = named.groupBy("branch_id", "order_date", "branch_name").agg(F.count(F.lit(1)).alias("n"))
    daily = counts.groupBy("branch_id", "order_date").agg(
        F.max(F.struct("n", "branch_name")).alias("top")
    ).select("branch_id", "order_date", F.col("top.branch_name").alias("branch_name"))
    by_day = Window.partitionBy("branch_id").orderBy("order_date")
    label = F.trim(fold_label("branch_name"))
    starts = daily.withColumn("__label", label).withColumn(
        "__prev", F.lag("__label").over(by_day)
    ).where(F.col("__prev").isNull() | (F.col("__label") != F.col("__prev")))
    nxt = F.lead("order_date").over(by_day)
    history = starts.select(
        "branch_id", "branch_name", F.col("order_date").alias("valid_from"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("valid_to"),
        F.when(nxt.isNull(), 1).otherwise(0).cast(IntegerType()).alias("is_current"),
    ).where("valid_from < valid_to")
    keyed = number_rows(history, [F.col("valid_from").asc(), F.col("branch_id").asc()], "restaurant_key")
    return keyed.select("restaurant_key", "branch_id", "branch_name", "valid_from", "valid_to", "is_current")


def scd2_branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of branch names from the current orders in ``folder``."""
    return branch_history(Warehouse(spark, folder).orders("branch_id", "branch_name", "order_date"))
