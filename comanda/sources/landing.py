"""Landing jobs: from raw sheet rows to typed, append-only landing tables.

Also the file manifest, the raw-table profile and the preview used to inspect
deliveries before loading them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from comanda.operators.session import scratch_folder
from comanda.sources.sheets import (
    ORDERS,
    SALES,
    SHEETS,
    STAFF,
    NothingLandedError,
    SheetSpec,
    land,
    read_sheet_table,
)


def land_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landing rows of the PEDIDOS sheet."""
    return land(read_sheet_table(spark, folder, ORDERS), ORDERS)


def land_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landing rows of the VENTAS sheet."""
    return land(read_sheet_table(spark, folder, SALES), SALES)


def land_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landing rows of the EMPLEADOS sheet, without its second branch column."""
    return land(read_sheet_table(spark, folder, STAFF), STAFF)


def manifest(sheets: dict[str, DataFrame]) -> DataFrame:
    """One row per delivery (sheet, src_file, loaded_at) with its row counts."""
    parts = [
        rows.groupBy("src_file", "loaded_at")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("src_row") > 1).alias("data_rows"),
            F.max("src_row").alias("max_src_row"),
        )
        .select(F.lit(sheet).alias("sheet"), "src_file", "loaded_at", "total_rows", "data_rows",
                "max_src_row")
        for sheet, rows in sheets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def require_landed(listing: DataFrame) -> DataFrame:
    """Fail the run when the listing is empty; otherwise return it unchanged."""
    if listing.isEmpty():
        raise NothingLandedError("no workbook delivery has landed")
    return listing


def landed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed workbook delivery per sheet, failing when nothing has landed."""
    sheets = {spec.sheet: read_sheet_table(spark, folder, spec) for spec in SHEETS}
    return require_landed(manifest(sheets))


def append_landing(rows: DataFrame, spec: SheetSpec, target: str) -> int:
    """Append landed rows to ``target/<landing table>`` and return how many were written."""
    seen = Observation(f"landed_{spec.landing}")
    landed = land(rows, spec).observe(seen, F.count(F.lit(1)).alias("rows"))
    landed.write.mode("append").parquet(f"{target.rstrip('/')}/{spec.landing}")
    return int(seen.get["rows"])


def extract_and_land(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily load: verify deliveries exist, then land orders, sales and staff in turn.

    Returns one row per landing table with the number of rows appended.  With no
    ``target`` the tables are appended under a new folder inside the session's
    shared checkpoint folder.
    """
    sheets = {spec.sheet: read_sheet_table(spark, folder, spec) for spec in SHEETS}
    require_landed(manifest(sheets))
    target = target or scratch_folder(spark, "landing")
    counts = [(spec.landing, append_landing(sheets[spec.sheet], spec, target)) for spec in SHEETS]
    schema = StructType([StructField("table_name", StringType()), StructField("rows_appended", LongType())])
    return spark.createDataFrame(counts, schema)


def profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: SQL type, the table's row count and the number of NULL cells, in one pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(cells), "__rows").select(
        "table_name", "column_name", "data_type", F.col("__rows").alias("row_count"), "null_count"
    )


def profile_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each raw sheet table, legend rows and repeats included."""
    parts = [profile(spec.table, read_sheet_table(spark, folder, spec)) for spec in SHEETS]
    return reduce(DataFrame.unionByName, parts)


def preview(rows: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in (src_file, src_row, loaded_at) order; a top-n, not a full sort."""
    return rows.orderBy("src_file", "src_row", "loaded_at").limit(n)


def preview_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The first three raw order sheet rows in a stable order, legend rows included."""
    return preview(read_sheet_table(spark, folder, ORDERS), 3)
