"""Refresh the three marts after each delivery, recomputing only the groups it touches.

State kept under one folder:

* ``current/orders``, ``current/sales``, ``current/staff``: the latest landed
  version of every key with the columns that the marts use, partitioned by a hash
  bucket of the key and merged per delivery (only touched buckets are rewritten);
* ``base/sales``, ``base/operations``, ``base/hr``: the marts' aggregates before
  their windows (one row per branch-month, branch-day or employee).

A delivery changes an aggregate row only if one of its orders, sales or staff
rows belonged to that row before or belongs to it now, or if the branch-name
mapping of its branch changed (a new or vanished id/name pair among current
orders).  Those rows are recomputed from the current tables; every other row is
kept.  The windows (running totals, ranks, moving averages, quartiles) are then
applied to the small aggregate tables, so the marts equal a full rebuild.

All tables of a delivery are published together, after the last one is written.
A delivery that was stopped has changed nothing, and one that is applied again
recomputes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from comanda.operators.current import DELIVERY_ORDER
from comanda.operators.dimension import broadcast_if_small
from comanda.operators.incremental import BUCKET, merge_latest, with_bucket
from comanda.operators.session import stored
from comanda.operators.versions import VersionedTables
from comanda.plans import marts
from comanda.plans.dimensions import build_dim_date, gross_profit
from comanda.plans.ods import employee_columns, order_columns, sale_columns
from comanda.sources.sheets import ORDERS, SALES, STAFF, SheetSpec, land_with_source

ORDER_COLUMNS = ("order_id", "order_date", "branch_id", "branch_name", "product_id", "product_name", "employee_id",
                 "subtotal", "preparation_time_min", "order_status")
SALE_COLUMNS = ("sale_id", "sale_date", "branch_id", "product_id", "gross_revenue", "net_revenue", "production_cost",
                "quantity_sold", "kpi_gross_margin_pct")
#: Marks rows that came with the last delivery merged into their bucket.
DELIVERED = "delivered"


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _in_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    g = groups.select(*[F.col(k).alias(f"__g_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(g[f"__g_{k}"]) for k in keys])
    return rows.join(broadcast_if_small(g), cond, how)


def _with_ids(rows: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is one of the (non-NULL) values in ``ids``."""
    i = ids.select(F.col(col).alias("__id"))
    return rows.join(broadcast_if_small(i), rows[col] == i["__id"], "left_semi")


class MartRefresh:
    """Incrementally maintained sales, operations and HR marts under ``state``."""

    def __init__(self, spark: SparkSession, state: str, buckets: int = 64):
        self.spark = spark
        self.tables = VersionedTables(spark, state)
        self.buckets = buckets
        self.calendar = build_dim_date(spark)

    # ------------------------------------------------------------ stored state

    def _current(self, name: str) -> DataFrame | None:
        rows = self.tables.read(f"current/{name}")
        return rows.drop(BUCKET, DELIVERED) if rows is not None else None

    def _base(self, name: str) -> DataFrame | None:
        return self.tables.read(f"base/{name}")

    # ------------------------------------------------------------ star rows

    def _pairs(self, orders: DataFrame | None, id_col: str, name_col: str) -> DataFrame:
        """Distinct (id, name) pairs of current orders: the branch or menu dimension without keys."""
        if orders is None:
            return self.spark.createDataFrame([], f"{id_col} bigint, {name_col} string")
        return stored(orders.select(id_col, name_col).distinct(), "names")

    @staticmethod
    def _named(rows: DataFrame, branches: DataFrame) -> DataFrame:
        b = broadcast_if_small(branches.select(F.col("branch_id").alias("__branch"),
                                               "branch_name"))
        return rows.join(b, rows["branch_id"] == b["__branch"], "left")

    def _dims(self, rows: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
        # A fact row is repeated once per matching branch and menu row, as the star schema does.
        m = broadcast_if_small(products.select(F.col("product_id").alias("__product")))
        return self._named(rows, branches).join(m, rows["product_id"] == m["__product"], "left")

    def _dated(self, rows: DataFrame, date: str, keys: Sequence[str]) -> DataFrame:
        cal = F.broadcast(self.calendar.select(F.col("full_date").alias("__day"), *keys[:-1]))
        return rows.join(cal, rows[date] == cal["__day"], "left")

    def _groups(self, rows: DataFrame, date: str, keys: Sequence[str], branches: DataFrame) -> DataFrame:
        """The groups of a branch mart that ``rows`` belong to."""
        days = rows.select(date, "branch_id").distinct()
        return self._named(self._dated(days, date, keys), branches).select(*keys)

    def _sales_star(self, sales: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
        s = sales.withColumn("gross_profit", gross_profit())
        return self._dims(self._dated(s, "sale_date", marts.SALES_MONTH_KEYS), branches, products)

    def _orders_star(self, orders: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
        return self._dims(self._dated(orders.drop("branch_name"), "order_date", marts.DAY_KEYS), branches, products)

    def _staff_star(self, orders: DataFrame, staff: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
        """Order rows with the id of their employee, null where no current employee has it."""
        o = self._dims(orders.drop("branch_name").withColumnRenamed("employee_id", "__taker"), branches, products)
        e = broadcast_if_small(staff.select("employee_id"))
        return o.join(e, o["__taker"].cast(StringType()) == e["employee_id"], "left")

    def _no_staff(self) -> DataFrame:
        cols = ["src_file string", "src_row int"] + [f"{n} {t.simpleString()}" for n, t in STAFF.columns]
        return employee_columns(self.spark.createDataFrame([], ", ".join(cols))).select(*marts.EMPLOYEE_ATTRS)

    # ------------------------------------------------------------ refresh

    def _merge(self, rows: DataFrame | None, spec: SheetSpec, name: str, layout: Callable[..., DataFrame],
               columns: Sequence[str]):
        """Merge a delivery; return (versions replaced, versions that it made current), and all now current."""
        before = self._current(name)
        if rows is None:
            return None, None, before
        landed = layout(land_with_source(rows, spec), "src_file", "src_row").select(*columns, *DELIVERY_ORDER)
        landed = with_bucket(landed, spec.key, self.buckets).withColumn(DELIVERED, F.lit(True))
        buckets = [r[0] for r in landed.select(BUCKET).distinct().collect()]  # at most `self.buckets` values
        if not buckets:
            return None, None, before
        table = f"current/{name}"
        held = self.tables.read(table, buckets)
        if held is not None:
            held = held.withColumn(DELIVERED, F.lit(False))
        self.tables.replace_parts(table, merge_latest(held, landed, spec.key), BUCKET, buckets)
        new = self.tables.read(table, buckets).where(DELIVERED)
        old = None
        if held is not None:
            # Only what tells their groups, as all current rows travel to this join.
            grouped_by = [c for c in (spec.key, spec.date_column, "branch_id", "employee_id") if c in columns]
            old = held.select(*dict.fromkeys(grouped_by)).join(new.select(spec.key), spec.key, "left_semi")
            old = stored(old, "replaced-versions")
        return old, new, self._current(name)

    def _replace(self, name: str, keys: Sequence[str], touched: DataFrame, fresh_from: DataFrame,
                 wild: DataFrame | None, aggregate) -> None:
        """Recompute the aggregate rows of ``touched`` groups and of branch names in ``wild``."""
        groups = stored(touched.select(*keys).distinct(), "touched-groups")
        scope = _in_groups(fresh_from, groups, keys, "left_semi")
        if wild is not None:
            # Rows of re-mapped branch names, plus touched groups of every other name (no row twice).
            others = _in_groups(fresh_from, wild, ["branch_name"], "left_anti")
            scope = _in_groups(fresh_from, wild, ["branch_name"], "left_semi").unionByName(
                _in_groups(others, groups, keys, "left_semi"))
        fresh = aggregate(scope)
        base = self._base(name)
        if base is not None:
            kept = _in_groups(base, groups, keys, "left_anti")
            if wild is not None:
                kept = _in_groups(kept, wild, ["branch_name"], "left_anti")
            fresh = kept.unionByName(fresh)
        self.tables.replace(f"base/{name}", fresh)

    @staticmethod
    def _moved(before: DataFrame, after: DataFrame, id_col: str, name_col: str) -> DataFrame | None:
        """Non-NULL ids whose set of names differs between two pair tables; None when there are none."""
        cols = [id_col, name_col]
        gone = before.join(after, _null_safe(before, after, cols), "left_anti")
        new = after.join(before, _null_safe(after, before, cols), "left_anti")
        ids = stored(
            gone.select(id_col).unionByName(new.select(id_col)).where(F.col(id_col).isNotNull()).distinct(), "moved-ids"
        )
        return None if ids.isEmpty() else ids

    def apply(self, order_rows: DataFrame | None = None, sale_rows: DataFrame | None = None,
              staff_rows: DataFrame | None = None) -> None:
        """Apply one delivery (any of the three sheets may be absent), as a whole or not at all."""
        with self.tables.change():
            self._apply(order_rows, sale_rows, staff_rows)

    def _apply(self, order_rows: DataFrame | None, sale_rows: DataFrame | None, staff_rows: DataFrame | None) -> None:
        orders_before = self._current("orders")
        branches_before = self._pairs(orders_before, "branch_id", "branch_name")
        products_before = self._pairs(orders_before, "product_id", "product_name")
        old_o, new_o, orders_after = self._merge(order_rows, ORDERS, "orders", order_columns, ORDER_COLUMNS)
        old_s, new_s, sales_after = self._merge(sale_rows, SALES, "sales", sale_columns, SALE_COLUMNS)
        old_e, new_e, staff_after = self._merge(staff_rows, STAFF, "staff", employee_columns, marts.EMPLOYEE_ATTRS)
        branches_after = self._pairs(orders_after, "branch_id", "branch_name")
        products_after = self._pairs(orders_after, "product_id", "product_name")
        after = (branches_after, products_after)

        # Branch ids whose id/name pairs changed re-map all their rows: recompute their names whole.
        # Changed ids and names stay distributed tables, joined rather than listed on the driver.
        moved_ids = self._moved(branches_before, branches_after, "branch_id", "branch_name")
        moved_products = self._moved(products_before, products_after, "product_id", "product_name")
        wild = None
        if moved_ids is not None:
            names = _with_ids(branches_before.unionByName(branches_after), moved_ids, "branch_id")
            wild = stored(names.select("branch_name").distinct(), "moved-names")

        def remapped(rows: DataFrame) -> DataFrame:
            return _with_ids(rows, moved_products, "product_id")

        def touched(old: DataFrame | None, new: DataFrame | None, current: DataFrame, date: str,
                    keys: Sequence[str]) -> DataFrame | None:
            """Groups of a branch mart that the delivery changed; None when there are none."""
            found = [self._groups(rows, date, keys, branches)
                     for rows, branches in ((old, branches_before), (new, branches_after)) if rows is not None]
            if moved_products is not None:
                found.append(self._groups(remapped(current), date, keys, branches_after))
            if not found and wild is not None:
                found.append(self._groups(current.limit(0), date, keys, branches_after))
            return reduce(DataFrame.unionByName, found) if found else None

        if sales_after is not None:
            groups = touched(old_s, new_s, sales_after, "sale_date", marts.SALES_MONTH_KEYS)
            if groups is not None:
                self._replace("sales", marts.SALES_MONTH_KEYS, groups, self._sales_star(sales_after, *after), wild,
                              marts.aggregate_sales_month)

        if orders_after is not None:
            groups = touched(old_o, new_o, orders_after, "order_date", marts.DAY_KEYS)
            if groups is not None:
                self._replace("operations", marts.DAY_KEYS, groups, self._orders_star(orders_after, *after), wild,
                              marts.aggregate_orders_day)

            changed = [v for v in (old_o, new_o, old_e, new_e) if v is not None]
            # Orders of re-mapped products or branches repeat per dimension row: their employees change.
            if moved_products is not None:
                changed.append(remapped(orders_after))
            if moved_ids is not None:
                changed.append(_with_ids(orders_after, moved_ids, "branch_id"))
            if changed:
                # Orders may also move to or from the row of those without a known employee.
                unknown = self.spark.createDataFrame([(None,)], "employee_id string")
                ids = [v.select(F.col("employee_id").cast(StringType()).alias("employee_id")).distinct() for v in changed]
                staff = staff_after.select(*marts.EMPLOYEE_ATTRS) if staff_after is not None else self._no_staff()

                def aggregate(star: DataFrame) -> DataFrame:
                    # An id has one current row, so its other columns can follow once the orders are added up.
                    per_id = marts.aggregate_employee(star, ["employee_id"])
                    return per_id.join(staff, "employee_id", "left").select(*marts.EMPLOYEE_ATTRS, *per_id.columns[1:])

                self._replace("hr", ["employee_id"], reduce(DataFrame.unionByName, [unknown, *ids]),
                              self._staff_star(orders_after, staff, *after), None, aggregate)

    # ------------------------------------------------------------ marts

    def mart_sales(self) -> DataFrame:
        return marts.mart_sales_windows(self._base("sales"))

    def mart_operations(self) -> DataFrame:
        return marts.mart_operations_windows(self._base("operations"))

    def mart_hr(self) -> DataFrame:
        return marts.mart_hr_windows(self._base("hr"))
