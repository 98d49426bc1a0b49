"""Row numbers for tables whose key may be null or repeated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = "__row"


def with_row_id(docs: DataFrame) -> DataFrame:
    """Append ``__row``, a number of its own for every row.

    ``docs`` must be a table scan (columns may be selected): its rows then get
    the same numbers each time they are read, also after an executor is lost.
    By default Spark cuts small tables by the number of cores it has at the
    moment, so the first call settles that number for the session.
    """
    spark, parts = docs.sparkSession, "spark.sql.files.minPartitionNum"
    if spark.conf.get(parts, None) is None:
        spark.conf.set(parts, str(spark.sparkContext.defaultParallelism))
    return docs.withColumn(ROW, F.monotonically_increasing_id())
