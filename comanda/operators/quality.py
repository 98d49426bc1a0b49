"""Declarative data-quality rules evaluated as Spark aggregates.

Rules are plain objects: ``not_null`` fails once per row whose column is NULL,
``unique`` once per non-NULL value occurring more than once, and
``accepted_values`` once per distinct non-NULL value outside its list.  All
``not_null`` and ``accepted_values`` rules of one table are fused into a single
aggregate pass; each ``unique`` rule is one grouped count with map-side
combining.  The report has one row per rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

NOT_NULL, UNIQUE, ACCEPTED_VALUES = "not_null", "unique", "accepted_values"

REPORT_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("rule", StringType()),
    StructField("failures", LongType()),
])


class QualityCheckFailed(AssertionError):
    """At least one data-quality rule failed."""


@dataclass(frozen=True)
class Rule:
    """One assertion on one column of one table."""

    layer: str
    table: str
    column: str
    rule: str
    values: tuple = field(default=())


def not_null(layer: str, table: str, *columns: str) -> list[Rule]:
    return [Rule(layer, table, c, NOT_NULL) for c in columns]


def unique(layer: str, table: str, *columns: str) -> list[Rule]:
    return [Rule(layer, table, c, UNIQUE) for c in columns]


def accepted_values(layer: str, table: str, column: str, values: Iterable) -> list[Rule]:
    return [Rule(layer, table, column, ACCEPTED_VALUES, tuple(values))]


def _fused_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame | None:
    fused = [r for r in rules if r.rule in (NOT_NULL, ACCEPTED_VALUES)]
    if not fused:
        return None
    aggs = []
    for i, r in enumerate(fused):
        c = F.col(r.column)
        if r.rule == NOT_NULL:
            aggs.append(F.count_if(c.isNull()).alias(f"r{i}"))
        else:
            outside = F.when(c.isNotNull() & ~c.isin(list(r.values)), c)
            aggs.append(F.count_distinct(outside).alias(f"r{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(r.layer).alias("layer"), F.lit(r.table).alias("table_name"),
            F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
            F.col(f"r{i}").cast(LongType()).alias("failures"),
        )
        for i, r in enumerate(fused)
    ])
    return counts.select(F.inline(rows))


def _unique_count(df: DataFrame, r: Rule) -> DataFrame:
    c = F.col(r.column)
    repeated = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.agg(F.count(F.lit(1)).cast(LongType()).alias("failures")).select(
        F.lit(r.layer).alias("layer"), F.lit(r.table).alias("table_name"),
        F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"), "failures",
    )


def evaluate(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure counts of ``rules`` over ``tables``: layer, table_name, column_name, rule, failures."""
    parts: list[DataFrame] = []
    for table in dict.fromkeys(r.table for r in rules):
        df = tables[table]
        table_rules = [r for r in rules if r.table == table]
        fused = _fused_counts(df, table_rules)
        if fused is not None:
            parts.append(fused)
        parts.extend(_unique_count(df, r) for r in table_rules if r.rule == UNIQUE)
    return reduce(DataFrame.unionByName, parts)


def with_passed(report: DataFrame) -> DataFrame:
    """Add ``passed`` = 1 when a rule has no failures, else 0."""
    return report.withColumn(
        "passed", F.when(F.col("failures") == 0, 1).otherwise(0).cast(IntegerType())
    )


def raise_on_failure(report: DataFrame) -> None:
    """Fail the task when any rule of a report failed."""
    failed = report.where(F.col("failures") > 0).select("table_name", "column_name", "rule").collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name}:{r.rule}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data-quality rules failed: {names}")


def run_layers(
    spark: SparkSession,
    layers: Sequence[tuple[str, Callable[[], Mapping[str, DataFrame]], Sequence[Rule]]],
) -> DataFrame:
    """Check layers in order; after the first failing layer the rest are skipped.

    A layer's report is a handful of rows, so it is collected to decide whether
    to go on.  ``tables`` is called only for layers that are checked, so the
    models of skipped layers are never built.  The returned report has ``failures`` (NULL when skipped) and a
    ``status`` of ``pass``, ``fail`` or ``skipped`` for every rule.
    """
    rows = []
    failed = False
    for _layer, tables, rules in layers:
        if failed:
            rows.extend((r.layer, r.table, r.column, r.rule, None, "skipped") for r in rules)
            continue
        counts = {
            (x.table_name, x.column_name, x.rule): x.failures
            for x in evaluate(tables(), rules).collect()
        }
        for r in rules:
            n = counts[(r.table, r.column, r.rule)]
            rows.append((r.layer, r.table, r.column, r.rule, n, "pass" if n == 0 else "fail"))
        failed = any(n > 0 for n in counts.values())
    schema = StructType([*REPORT_SCHEMA.fields, StructField("status", StringType())])
    return spark.createDataFrame(rows, schema)
