"""Landed files and landing tables.

``file_listing`` lists delivered workbook files from their metadata only (the
``binaryFile`` source reads no contents when only path and length are
selected) and fails when nothing has landed.  ``create_landing_tables``
(re)creates the typed, append-only landing tables in a catalog database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.sources.sheets import SHEETS, NothingLandedError


def file_listing(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per landed file under ``folder``: name, size in KB (bytes / 1024) and landing time."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            "path",
            F.round(F.col("length") / F.lit(1024), 2).alias("size_kb"),
            F.col("modificationTime").alias("landed_at"),
        )
    )
    if files.isEmpty():
        raise NothingLandedError(f"no files matching {pattern} under {folder}")
    return files


def landing_ddl(database: str) -> list[str]:
    """Statements that create the database and replace the three typed landing tables."""
    statements = [f"CREATE DATABASE IF NOT EXISTS {database}"]
    for spec in SHEETS:
        cols = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in spec.columns)
        statements.append(f"DROP TABLE IF EXISTS {database}.{spec.landing}")
        statements.append(f"CREATE TABLE {database}.{spec.landing} ({cols}) USING parquet")
    return statements


def create_landing_tables(spark: SparkSession, database: str) -> None:
    """Create ``database`` and (re)create its empty landing tables."""
    for statement in landing_ddl(database):
        spark.sql(statement)


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> dict[str, int]:
    """Append each DataFrame to the relational table of the same name; return rows written per table.

    The database, its driver on the classpath and the credentials in
    ``properties`` are the caller's; rows are counted as they are written.
    """
    from pyspark.sql import Observation

    written = {}
    for name, df in tables.items():
        seen = Observation(f"export_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.jdbc(url, name, mode="append",
                                                                      properties=properties)
        written[name] = int(seen.get["rows"])
    return written
