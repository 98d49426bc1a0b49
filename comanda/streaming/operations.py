"""Streaming daily operations and monthly sales, tolerant of late rows up to a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from comanda.functions.labels import matches_any_label
from comanda.sources.sheets import ORDERS, SALES
from comanda.streaming.landing import sheet_stream
from comanda.streaming.upkeep import KeyedUpkeep

LATENESS_DAYS = 30


def daily_operations_upkeep(state_path: str, output_path: str, lateness_days: int = LATENESS_DAYS,
                            buckets: int = 64) -> KeyedUpkeep:
    """Daily order count, revenue and cancellations per branch from order deliveries."""

    def derive(rows: DataFrame) -> DataFrame:
        return rows.select(
            "order_id", "loaded_at", "src_file", "src_row",
            F.col("business_date").alias("order_date"),
            F.col("branch_id").cast(LongType()).alias("branch_id"),
            "subtotal", "order_status",
        )

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_date", "branch_id").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("subtotal").alias("revenue"),
            F.count_if(matches_any_label("order_status", ["Cancelado"])).alias("cancelled_orders"),
        )

    return KeyedUpkeep(
        spec=ORDERS, lateness_days=lateness_days, group_columns=("order_date", "branch_id"),
        partition_columns=("order_date",), derive=derive, aggregate=aggregate,
        zero={"order_count": F.lit(0).cast(LongType()),
              "revenue": F.lit(None).cast(DecimalType(20, 2)),
              "cancelled_orders": F.lit(0).cast(LongType())},
        period=F.trunc("order_date", "month"),
        state_path=state_path, output_path=output_path, buckets=buckets,
    )


def monthly_sales_upkeep(state_path: str, output_path: str, lateness_days: int = LATENESS_DAYS,
                         buckets: int = 64) -> KeyedUpkeep:
    """Monthly sale count and net revenue per branch from sale deliveries."""

    def derive(rows: DataFrame) -> DataFrame:
        return rows.select(
            "sale_id", "loaded_at", "src_file", "src_row",
            F.year("business_date").alias("year"), F.month("business_date").alias("month"),
            F.col("branch_id").cast(LongType()).alias("branch_id"), "net_revenue",
        )

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("year", "month", "branch_id").agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("net_revenue").alias("net_revenue"),
        )

    return KeyedUpkeep(
        spec=SALES, lateness_days=lateness_days, group_columns=("year", "month", "branch_id"),
        partition_columns=("year", "month"), derive=derive, aggregate=aggregate,
        zero={"sale_count": F.lit(0).cast(LongType()),
              "net_revenue": F.lit(None).cast(DecimalType(20, 2))},
        period=F.make_date("year", "month", F.lit(1)),
        state_path=state_path, output_path=output_path, buckets=buckets,
    )


def run_available(spark: SparkSession, upkeep: KeyedUpkeep, source: str, schema, checkpoint: str) -> DataFrame:
    """Process every delivery present under ``source`` and return the maintained table."""
    query = upkeep.start(sheet_stream(spark, source, schema), checkpoint)
    query.awaitTermination()
    return upkeep.result(spark)


def daily_operations_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained daily operations, typed as reported."""
    out = spark.read.parquet(output_path).where(F.col("order_count") > 0)
    return out.select(F.col("order_date").cast("date").alias("order_date"), "branch_id", "order_count",
                      "revenue", "cancelled_orders")


def monthly_sales_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained monthly sales, typed as reported."""
    out = spark.read.parquet(output_path).where(F.col("sale_count") > 0)
    return out.select(F.col("year").cast(IntegerType()).alias("year"),
                      F.col("month").cast(IntegerType()).alias("month"), "branch_id", "sale_count",
                      "net_revenue")
