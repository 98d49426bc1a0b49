"""The three workbook sheets and their typed landing tables.

A sheet table holds one row per spreadsheet data row, with the file
(``src_file``), the 1-based position (``src_row``) and the load time
(``loaded_at``) of the delivery it came from.  Position 1 of every file is the
sheet's legend row and never a record.  Landing drops legend rows and rows
without a business key, keeps every other row exactly as delivered (repeats
included, as a blind append keeps them) and fixes the column types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

SOURCE_COLUMNS = ("src_file", "src_row", "loaded_at")

_S, _I, _L, _T = StringType(), IntegerType(), LongType(), TimestampType()


def _D(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


class MissingSheetColumnError(ValueError):
    """A required sheet column is absent from the delivered rows."""


class NothingLandedError(RuntimeError):
    """No workbook delivery has landed, so there is nothing to load."""


@dataclass(frozen=True)
class SheetSpec:
    """Layout of one workbook sheet and of the landing table it feeds."""

    sheet: str
    table: str
    landing: str
    key: str
    date_column: str
    columns: tuple[tuple[str, DataType], ...]
    headers: dict[str, str] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]


ORDERS = SheetSpec(
    sheet="PEDIDOS",
    table="order_sheet",
    landing="stg_orders",
    key="order_id",
    date_column="order_date",
    columns=(
        ("order_id", _S), ("order_date", _S), ("year", _I), ("month", _I), ("quarter", _I),
        ("branch_id", _I), ("branch_name", _S), ("channel_id", _I), ("channel_name", _S),
        ("status_id", _I), ("order_status", _S), ("product_id", _I), ("product_name", _S),
        ("quantity", _I), ("unit_price", _D(10, 2)), ("discount_pct", _D(5, 2)),
        ("subtotal", _D(10, 2)), ("employee_id", _L), ("payment_method_id", _I),
        ("payment_method", _S), ("preparation_time_min", _I), ("kpi_avg_ticket", _D(10, 2)),
        ("kpi_service_time_min", _D(10, 2)), ("kpi_cancellation_rate", _D(5, 2)),
        ("loaded_at", _T),
    ),
    # Spanish sheet headers of PEDIDOS and the landing column each one feeds.
    headers={
        "ID_Pedido": "order_id", "Fecha_Pedido": "order_date", "Año": "year", "Mes": "month",
        "Trimestre": "quarter", "FK_ID_Sede": "branch_id", "Sede": "branch_name",
        "FK_ID_Canal": "channel_id", "Canal": "channel_name", "FK_ID_Estado": "status_id",
        "Estado_Pedido": "order_status", "FK_ID_Producto": "product_id", "Producto": "product_name",
        "Cantidad": "quantity", "Precio_Unitario_PEN": "unit_price", "Descuento_Pct": "discount_pct",
        "Subtotal_PEN": "subtotal", "FK_ID_Empleado": "employee_id",
        "FK_ID_MetodoPago": "payment_method_id", "Metodo_Pago": "payment_method",
        "Tiempo_Preparacion_Min": "preparation_time_min", "KPI_Ticket_Promedio": "kpi_avg_ticket",
        "KPI_Tiempo_Atencion_Min": "kpi_service_time_min",
        "KPI_Tasa_Cancelacion": "kpi_cancellation_rate",
    },
)

SALES = SheetSpec(
    sheet="VENTAS",
    table="sale_sheet",
    landing="stg_sales",
    key="sale_id",
    date_column="sale_date",
    columns=(
        ("sale_id", _S), ("sale_date", _S), ("year", _I), ("month", _I), ("quarter", _I),
        ("order_id", _S), ("branch_id", _I), ("branch_name", _S), ("channel_id", _I),
        ("channel_name", _S), ("product_id", _I), ("product_name", _S), ("quantity_sold", _I),
        ("unit_price", _D(10, 2)), ("discount_pct", _D(5, 2)), ("gross_revenue", _D(10, 2)),
        ("net_revenue", _D(10, 2)), ("production_cost", _D(10, 2)), ("payment_method_id", _I),
        ("payment_method", _S), ("kpi_gross_margin_pct", _D(5, 2)), ("kpi_net_revenue", _D(10, 2)),
        ("kpi_avg_ticket", _D(10, 2)), ("loaded_at", _T),
    ),
    # Spanish sheet headers of VENTAS and the landing column each one feeds.
    headers={
        "ID_Venta": "sale_id", "Fecha_Venta": "sale_date", "Año": "year", "Mes": "month",
        "Trimestre": "quarter", "FK_ID_Pedido": "order_id", "FK_ID_Sede": "branch_id",
        "Sede": "branch_name", "FK_ID_Canal": "channel_id", "Canal": "channel_name",
        "FK_ID_Producto": "product_id", "Producto": "product_name",
        "Cantidad_Vendida": "quantity_sold", "Precio_Unitario_PEN": "unit_price",
        "Descuento_Pct": "discount_pct", "Ingreso_Bruto_PEN": "gross_revenue",
        "Ingreso_Neto_PEN": "net_revenue", "Costo_Produccion_PEN": "production_cost",
        "FK_ID_MetodoPago": "payment_method_id", "Metodo_Pago": "payment_method",
        "KPI_Margen_Bruto_Pct": "kpi_gross_margin_pct", "KPI_Ingreso_Neto_PEN": "kpi_net_revenue",
        "KPI_Ticket_Promedio_PEN": "kpi_avg_ticket",
    },
)

STAFF = SheetSpec(
    sheet="EMPLEADOS",
    table="staff_sheet",
    landing="stg_employees",
    key="employee_id",
    date_column="hire_date",
    columns=(
        ("employee_id", _S), ("first_name", _S), ("last_name", _S), ("branch_id", _I),
        ("branch_name", _S), ("role_id", _I), ("role_name", _S), ("shift_id", _I),
        ("shift_name", _S), ("hire_date", _S), ("base_salary", _D(10, 2)),
        ("years_experience", _D(5, 2)), ("annual_absence_days", _D(5, 2)),
        ("orders_attended", _I), ("customer_rating", _D(3, 2)), ("kpi_productivity", _D(10, 2)),
        ("kpi_satisfaction", _D(3, 2)), ("kpi_attendance_pct", _D(5, 2)), ("loaded_at", _T),
    ),
    # Spanish sheet headers of EMPLEADOS and the landing column each one feeds.
    headers={
        "ID_Empleado": "employee_id", "Nombre": "first_name", "Apellido": "last_name",
        "ID_Sede": "branch_id", "Sede": "branch_name", "ID_Cargo": "role_id", "Cargo": "role_name",
        "ID_Turno": "shift_id", "Turno": "shift_name", "Fecha_Ingreso": "hire_date",
        "Salario_Base_PEN": "base_salary", "Años_Experiencia": "years_experience",
        "Dias_Ausentismo_Anual": "annual_absence_days", "Pedidos_Atendidos": "orders_attended",
        "Calificacion_Cliente": "customer_rating", "KPI_Productividad": "kpi_productivity",
        "KPI_Satisfaccion": "kpi_satisfaction", "KPI_Asistencia_Pct": "kpi_attendance_pct",
        "FK_ID_Sede": "fk_branch_id",
    },
    dropped=("fk_branch_id",),
)

SHEETS = (ORDERS, SALES, STAFF)


def read_sheet_table(spark: SparkSession, folder: str, spec: SheetSpec) -> DataFrame:
    """Read the raw rows of one sheet from ``folder/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{spec.table}.parquet")


def rename_headers(rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Rename Spanish sheet headers to landing column names; others stay as they are."""
    present = {k: v for k, v in spec.headers.items() if k in rows.columns}
    return rows.withColumnsRenamed(present) if present else rows


def require_columns(rows: DataFrame, spec: SheetSpec, extra: tuple[str, ...] = ()) -> None:
    """Fail when a required sheet column is missing; extra columns are ignored."""
    needed = [c for c in spec.column_names if c != "loaded_at"] + list(extra)
    missing = [c for c in needed if c not in rows.columns]
    if missing:
        raise MissingSheetColumnError(f"sheet {spec.sheet} lacks required columns: {missing}")


def data_rows(rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Drop each file's legend row (position 1) and rows without a business key."""
    return rows.where((F.col("src_row") > 1) & F.col(spec.key).isNotNull())


def _typed(spec: SheetSpec, rows: DataFrame) -> list[Column]:
    out = []
    for name, dtype in spec.columns:
        if name == "loaded_at" and name not in rows.columns:
            out.append(F.current_timestamp().alias(name))
        else:
            out.append(F.col(name).cast(dtype).alias(name))
    return out


def land(rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Typed landing rows of one sheet: legend rows and NULL keys dropped, nothing else.

    Values are kept exactly (no trimming, recasing or parsing); the source file
    and position are not carried.  Rows without ``loaded_at`` are stamped with
    the current time, as an insert into the landing table would.
    """
    require_columns(rows, spec)
    return data_rows(rows, spec).select(_typed(spec, rows))


def land_with_source(rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Landing rows that keep ``src_file`` and ``src_row`` for tracing."""
    require_columns(rows, spec, extra=("src_file", "src_row"))
    typed = _typed(spec, rows)
    return data_rows(rows, spec).select(
        F.col("src_file").cast(StringType()).alias("src_file"),
        F.col("src_row").cast(IntegerType()).alias("src_row"),
        *typed[:-1],
        typed[-1],
    )


def source_columns_first(df: DataFrame) -> DataFrame:
    """Reorder to ``src_file, src_row`` followed by the remaining columns."""
    rest = [c for c in df.columns if c not in ("src_file", "src_row")]
    return df.select("src_file", "src_row", *rest)
