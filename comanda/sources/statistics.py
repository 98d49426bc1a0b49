"""Column statistics that stay current as deliveries arrive.

Each delivery is summarised once: exact counts, and sketches of distinct values,
ranks and frequent values.  Sketches of all deliveries combine to those of all
rows, within the same error bounds, so old deliveries are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from comanda.operators.incremental import read_if_exists
from comanda.operators.session import scratch_folder
from comanda.sources.sheets import SHEETS, read_sheet_table

#: Distinct counts have a standard error of 1.04 / sqrt(2 ** DISTINCT_BITS), about 1.1%.
DISTINCT_BITS = 13
#: Ranks are off by about 0.4% of the values at most.
RANK_ACCURACY = 800
#: Counts of frequent values are off by less than 0.1% of the values.
TRACKED_VALUES = 2000
#: Values above this share of the non-null cells are listed; it lies between the
#: share that must be listed (1%) and the one that must not (0.5%).
FREQUENT_SHARE = 0.0075
QUARTILES = (0.25, 0.5, 0.75)


def _kind(dtype: DataType) -> str:
    return "number" if isinstance(dtype, NumericType) else "text" if isinstance(dtype, StringType) else "other"


def delivery_statistics(rows: DataFrame, *delivery: Column) -> DataFrame:
    """One row per delivery and column with its count and sketches, in one pass; all rows are one delivery by default."""
    measures: list[Column] = []
    for i, field in enumerate(rows.schema.fields):
        cell = F.col(f"`{field.name}`")
        measures += [
            F.count(cell).alias(f"n{i}"), F.hll_sketch_agg(cell.cast("string"), DISTINCT_BITS).alias(f"d{i}"),
        ]
        if _kind(field.dataType) == "number":
            measures.append(F.kll_sketch_agg_double(cell.cast("double"), RANK_ACCURACY).alias(f"q{i}"))
        if _kind(field.dataType) == "text":
            tracked = F.call_function("approx_top_k_accumulate", cell, F.lit(TRACKED_VALUES))
            measures.append(tracked.alias(f"f{i}"))
    found = rows.groupBy(*delivery).agg(*measures)

    def entry(i: int, name: str, kind: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("value_count"),
            F.col(f"d{i}").alias("distinct_values"), (F.col(f"q{i}") if kind == "number" else F.lit(None)).alias("ranks"),
            (F.col(f"f{i}") if kind == "text" else F.lit(None)).alias("frequent"),
        )

    entries = [entry(i, f.name, _kind(f.dataType)) for i, f in enumerate(rows.schema.fields)]
    return found.select(*found.columns[:len(delivery)], F.inline(F.array(*entries)))


def add_deliveries(rows: DataFrame, store: str) -> None:
    """Store the statistics of the deliveries in ``rows`` that ``store`` does not have yet.

    Of the others only the load time is read; adding a delivery again changes nothing.
    """
    known = read_if_exists(rows.sparkSession, store)
    times = rows.select("loaded_at").distinct()
    if known is not None:
        times = times.join(known.select(F.col("delivery").alias("loaded_at")), "loaded_at", "left_anti")
    first, last = times.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return
    # The range lets the scan skip old parts of the table; the join settles the rest.
    new = rows.where(F.col("loaded_at").between(first, last)).join(times, "loaded_at", "left_semi").select(*rows.columns)
    delivery_statistics(new, F.col("loaded_at").alias("delivery")).write.mode("append").parquet(store)


def combined_statistics(store: DataFrame) -> DataFrame:
    """Statistics of each column over all stored deliveries."""
    columns = ["column_name", "value_count", "distinct_est", "q1", "median", "q3", "frequent_values"]
    base = [
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).cast("double").alias("distinct_est"),
    ]
    missing = F.lit(None).cast("double")
    no_values = F.lit(None).cast("array<string>").alias("frequent_values")
    some = F.col("value_count") > 0

    numbers = store.where("kind = 'number'").groupBy("column_name").agg(*base, F.kll_merge_agg_double("ranks").alias("ranks"))
    cuts = F.kll_sketch_get_quantile_double("ranks", F.array(*[F.lit(q) for q in QUARTILES]))
    numbers = numbers.withColumn("cuts", F.when(some, cuts)).select(
        *columns[:3], *[F.col("cuts")[i].alias(c) for i, c in enumerate(columns[3:6])], no_values
    )
    tracked = F.call_function("approx_top_k_combine", F.col("frequent"), F.lit(TRACKED_VALUES))
    texts = store.where("kind = 'text'").groupBy("column_name").agg(*base, tracked.alias("frequent"))
    # No more than 1 / FREQUENT_SHARE values can be that frequent.
    top = F.call_function("approx_top_k_estimate", F.col("frequent"), F.lit(int(1 / FREQUENT_SHARE) + 1))
    often = F.filter(top, lambda v: v["item"].isNotNull() & (v["count"] > F.col("value_count") * FREQUENT_SHARE))
    values = F.coalesce(F.when(some, F.transform(often, lambda v: v["item"])), F.array().cast("array<string>"))
    texts = texts.select(*columns[:3], *[missing.alias(c) for c in columns[3:6]], values.alias("frequent_values"))
    others = store.where("kind = 'other'").groupBy("column_name").agg(*base).select(
        *columns[:3], *[missing.alias(c) for c in columns[3:6]], no_values
    )
    return numbers.union(texts).union(others)


def column_statistics(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Counts, distinct counts, quartiles and frequent values of every column of the sheet tables.

    New deliveries are summarised into ``store`` (by default a new folder that lasts
    as long as the session); the result combines what is stored.
    """
    store = store or scratch_folder(spark, "statistics")
    tables = []
    for spec in SHEETS:
        rows = read_sheet_table(spark, folder, spec)
        add_deliveries(rows, f"{store}/{spec.table}")
        known = read_if_exists(spark, f"{store}/{spec.table}")
        if known is None:  # nothing delivered yet
            known = delivery_statistics(rows)
        tables.append(combined_statistics(known).select(F.lit(spec.table).alias("table_name"), "*"))
    return reduce(DataFrame.union, tables)
