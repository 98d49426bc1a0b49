"""Validation of order deliveries as they arrive.

A delivery is one ``(src_file, loaded_at)``.  Its report counts missing keys,
unreadable dates, unknown statuses and repeated ids among its data rows and
passes it only when there are no missing keys, bad dates or repeats.  Rows of
failed deliveries can be quarantined to a side table for repair at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from comanda.functions.dates import parse_date_text
from comanda.functions.labels import ORDER_STATUS, matches_any_label

DELIVERY = ("src_file", "loaded_at")


def delivery_report(order_sheet: DataFrame) -> DataFrame:
    """One row per delivery with its validation counts and ``passed`` flag."""
    data = order_sheet.where(F.col("src_row") > 1)
    status = F.col("order_status")
    counts = data.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_keys"),
        F.count_if(F.col("order_date").isNotNull() & parse_date_text("order_date").isNull())
        .alias("bad_dates"),
        F.count_if(status.isNotNull() & ~matches_any_label(status, ORDER_STATUS.keys()))
        .alias("unknown_status"),
    )
    repeats = (
        data.where(F.col("order_id").isNotNull())
        .groupBy(*DELIVERY, "order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .groupBy(*DELIVERY)
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    # Deliveries holding only a legend row still get a report line.
    files = order_sheet.select(*DELIVERY).distinct()
    report = (
        files.join(counts, list(DELIVERY), "left")
        .join(repeats, list(DELIVERY), "left")
        .fillna(0, ["data_rows", "null_keys", "bad_dates", "unknown_status", "repeated_ids"])
    )
    ok = (F.col("null_keys") == 0) & (F.col("bad_dates") == 0) & (F.col("repeated_ids") == 0)
    return report.select(
        "src_file", "loaded_at", "data_rows", "null_keys", "bad_dates", "unknown_status",
        "repeated_ids", F.when(ok, 1).otherwise(0).cast(IntegerType()).alias("passed"),
    )


def validate_and_quarantine(order_sheet: DataFrame, report_path: str, quarantine_path: str) -> DataFrame:
    """Write the delivery report and the rows of failed deliveries; return the stored report."""
    spark = order_sheet.sparkSession
    delivery_report(order_sheet).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    failed = report.where(F.col("passed") == 0).select(*DELIVERY)
    order_sheet.join(failed, list(DELIVERY), "left_semi").write.mode("overwrite").parquet(quarantine_path)
    return report
