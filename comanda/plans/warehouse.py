"""The warehouse as one lazily composed set of models over the three sheet tables.

``Warehouse(spark, folder)`` reads ``order_sheet``, ``sale_sheet`` and
``staff_sheet`` from ``folder`` and exposes every model as a DataFrame built on
first use and shared by the models that depend on it, so one query plan never
computes a dimension twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from comanda.operators.session import stored
from comanda.plans import dimensions, marts, ods
from comanda.sources.sheets import ORDERS, SALES, STAFF, land, read_sheet_table


class Warehouse:
    """All layers of the warehouse over one folder of sheet tables.

    A report that needs few columns of current orders or sales names them; the
    models then have no others, and no others are shuffled or stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, order_columns: Sequence[str] = (), sale_columns: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = folder
        self.order_columns = order_columns
        self.sale_columns = sale_columns

    # Raw sheet rows, exactly as delivered.
    @cached_property
    def order_sheet(self) -> DataFrame:
        return read_sheet_table(self.spark, self.folder, ORDERS)

    @cached_property
    def sale_sheet(self) -> DataFrame:
        return read_sheet_table(self.spark, self.folder, SALES)

    @cached_property
    def staff_sheet(self) -> DataFrame:
        return read_sheet_table(self.spark, self.folder, STAFF)

    # Staging: landed rows, legend rows and NULL keys dropped.
    @cached_property
    def stg_orders(self) -> DataFrame:
        return land(self.order_sheet, ORDERS)

    @cached_property
    def stg_sales(self) -> DataFrame:
        return land(self.sale_sheet, SALES)

    @cached_property
    def stg_employees(self) -> DataFrame:
        return land(self.staff_sheet, STAFF)

    # Operational store.
    @cached_property
    def ods_orders(self) -> DataFrame:
        return ods.build_ods_orders(self.order_sheet, self.order_columns)

    @cached_property
    def ods_sales(self) -> DataFrame:
        return ods.build_ods_sales(self.sale_sheet, self.sale_columns)

    @cached_property
    def ods_employees(self) -> DataFrame:
        return ods.build_ods_employees(self.staff_sheet)

    # Current rows with only the named columns; nothing else is read.
    def orders(self, *columns: str) -> DataFrame:
        return ods.build_ods_orders(self.order_sheet, columns)

    def sales(self, *columns: str) -> DataFrame:
        return ods.build_ods_sales(self.sale_sheet, columns)

    def employees(self, *columns: str) -> DataFrame:
        return ods.build_ods_employees(self.staff_sheet, columns)

    @cached_property
    def shared_ods_orders(self) -> DataFrame:
        """ODS orders stored once; the order fact and two dimensions read the columns they need."""
        return stored(self.ods_orders, "current-orders")

    @cached_property
    def shared_ods_sales(self) -> DataFrame:
        """ODS sales stored once, for reports that read them several times."""
        return stored(self.ods_sales, "current-sales")

    @cached_property
    def named_orders(self) -> DataFrame:
        """Distinct branch and product ids and names of current orders.

        They come from the stored orders where the order fact has them stored
        anyway, otherwise from a pass over these four columns alone.
        """
        names = ("branch_id", "branch_name", "product_id", "product_name")
        if "shared_ods_orders" in self.__dict__:
            return self.shared_ods_orders.select(*names)
        return stored(self.orders(*names).distinct(), "order-names")

    # Dimensions and facts.
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.spark)

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return dimensions.build_dim_restaurant(self.named_orders)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dimensions.build_dim_employee(self.ods_employees)

    @cached_property
    def dim_menu_item(self) -> DataFrame:
        return dimensions.build_dim_menu_item(self.named_orders)

    @cached_property
    def joined_orders(self) -> DataFrame:
        """Order fact rows without their own key; reports need no numbering of all orders."""
        return dimensions.join_orders(
            self.shared_ods_orders, self.dim_date, self.dim_restaurant, self.dim_employee, self.dim_menu_item
        )

    @cached_property
    def joined_sales(self) -> DataFrame:
        """Sale fact rows without their own key."""
        sales = self.shared_ods_sales if "shared_ods_sales" in self.__dict__ else self.ods_sales
        return dimensions.join_sales(
            sales, self.dim_date, self.dim_restaurant, self.dim_menu_item
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return dimensions.number_orders(self.joined_orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        # Numbering reads its rows several times.
        return dimensions.build_fact_sales(
            self.shared_ods_sales, self.dim_date, self.dim_restaurant, self.dim_menu_item
        )

    # Marts.
    @cached_property
    def mart_sales(self) -> DataFrame:
        return marts.build_mart_sales(self.joined_sales, self.dim_date, self.dim_restaurant)

    @cached_property
    def mart_operations(self) -> DataFrame:
        return marts.build_mart_operations(self.joined_orders, self.dim_date, self.dim_restaurant)

    @cached_property
    def mart_hr(self) -> DataFrame:
        return marts.build_mart_hr(self.joined_orders, self.dim_employee)

    def model(self, name: str) -> DataFrame:
        """A model by table name, e.g. ``"fact_orders"``."""
        return getattr(self, name)
