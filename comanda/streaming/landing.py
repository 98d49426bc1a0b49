"""Continuous landing of order sheet deliveries.

Deliveries arrive as Parquet files of sheet rows in a source folder.  The
stream drops legend rows and rows without an order id and appends the rest,
with their source file and position, to a Parquet landing table through the
file sink.  The sink's commit log and the query's checkpoint make each
micro-batch land exactly once, so stopping and restarting never loses or
repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comanda.sources.sheets import ORDERS, SheetSpec, land_with_source


def sheet_stream(spark: SparkSession, source: str, schema: StructType, max_files: int = 64) -> DataFrame:
    """A stream of sheet rows from the Parquet delivery files appearing under ``source``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def start_landing(rows: DataFrame, target: str, checkpoint: str, spec: SheetSpec = ORDERS,
                  available_now: bool = True) -> StreamingQuery:
    """Start appending landed rows of a sheet stream to ``target``.

    With ``available_now`` the query processes everything present and stops,
    which suits a scheduled run; otherwise it keeps running every minute.
    """
    landed = land_with_source(rows, spec)
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def land_available(spark: SparkSession, source: str, schema: StructType, target: str,
                   checkpoint: str, spec: SheetSpec = ORDERS) -> DataFrame:
    """Land every delivery present under ``source`` and return the landing table."""
    query = start_landing(sheet_stream(spark, source, schema), target, checkpoint, spec)
    query.awaitTermination()
    return spark.read.parquet(target)
