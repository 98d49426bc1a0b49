"""The nightly run: delivered workbooks in, checked marts out, all or nothing.

Under the target folder lie

* ``landing/<sheet table>``: the typed rows of all delivered files, by landing day;
* ``landing/files``: the files that have landed, written after their rows;
* ``runs/<run>/<layer>/<table>``: every model of a run, and its ``quality`` report;
* ``published``: one row per finished run, written last.

Readers take the run that ``published`` names last, so a run that stops anywhere
leaves the marts of the one before in place.  Nothing is ever overwritten
but landing days, and those by the same rows and what arrived since.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.dates import utc_date
from comanda.operators.incremental import read_if_exists
from comanda.operators.quality import raise_on_failure
from comanda.operators.session import scratch_folder, stored
from comanda.plans.build import WarehouseBuild, build_layers
from comanda.plans.checks import suite_report
from comanda.sources.delivered import delivered_rows
from comanda.sources.landing import require_landed
from comanda.sources.sheets import SHEETS
from comanda.sources.workbook import typed_sheet

LANDED_ON = "landed_on"


def _replace_days(df: DataFrame, path: str) -> None:
    # One writer a day, or several where a day is large.
    df.hint("rebalance", LANDED_ON).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDED_ON).parquet(path)


def land_new_files(spark: SparkSession, files: DataFrame, landing: str) -> dict[str, DataFrame]:
    """Land the files that have not landed yet; return the rows of every sheet table landed so far.

    Days with a new file are landed again as a whole, and a file counts as landed
    only once all its rows are stored.  So neither a repeated run nor one that
    was stopped lands a row twice.  ``files`` must hold all files of such days.
    """
    files = require_landed(files).withColumn(LANDED_ON, utc_date("loaded_at"))
    landed = read_if_exists(spark, f"{landing}/files")
    new = files if landed is None else files.join(landed.select("delivery_id"), "delivery_id", "left_anti")
    days = [r[0] for r in new.select(LANDED_ON).distinct().collect()]  # usually one
    if days:
        todo = files.where(F.col(LANDED_ON).isin(days))
        rows = stored(delivered_rows(todo), "workbook-rows").withColumnRenamed("file_name", "src_file")
        for spec in SHEETS:
            sheet = typed_sheet(rows.where(F.col("sheet") == spec.sheet), spec).where(F.col(spec.key) != "")
            _replace_days(sheet.withColumn(LANDED_ON, utc_date("loaded_at")), f"{landing}/{spec.table}")
        _replace_days(todo.drop("content"), f"{landing}/files")
    tables = {}
    for spec in SHEETS:
        schema = typed_sheet(_no_rows(spark), spec).schema
        tables[spec.table] = spark.read.schema(schema).parquet(f"{landing}/{spec.table}")
    return tables


def _no_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "src_file string, src_row int, loaded_at timestamp, cells map<string, string>")


def run_night(spark: SparkSession, files: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Land ``files``, build and check every model and publish the run.

    Returns one row per model (``layer``, ``table_name``, ``row_count``,
    ``failures``, ``status``) and the report of all rules.  Models after the first
    layer with a failure are built but not checked.
    """
    target = target.rstrip("/")
    sheets = land_new_files(spark, files, f"{target}/landing")
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    build = WarehouseBuild(spark, f"{target}/runs/{run}")
    models = build_layers(build, sheets)
    report = build.store("checks", "quality", suite_report(spark, models))
    build.counts.pop()  # the report is no model
    checked = report.groupBy("table_name").agg(
        F.sum("failures").alias("failures"),
        F.when(F.count_if(F.col("status") == "skipped") > 0, "skipped")
        .when(F.sum("failures") > 0, "fail").otherwise("pass").alias("status"),
    )
    summary = stored(build.report().join(checked, "table_name"), "nightly-summary")
    failed = report.where("status = 'fail'").count()
    # A single file, which appears in one step.
    spark.createDataFrame([(run, failed)], "run string, failed_rules long").coalesce(1).write.mode("append").parquet(
        f"{target}/published"
    )
    return summary.select("layer", "table_name", "row_count", "failures", "status"), report


def published_model(spark: SparkSession, target: str, layer: str, table: str) -> DataFrame:
    """A model of the latest finished run, e.g. ``published_model(spark, target, "marts", "mart_hr")``."""
    target = target.rstrip("/")
    run = spark.read.parquet(f"{target}/published").agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{target}/runs/{run}/{layer}/{table}")


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/workbooks.parquet")


def nightly_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """From the ``workbooks`` in ``folder`` to published marts; one row per model, failures included.

    With no ``target`` the tables go to a new folder that lasts as long as the session.
    """
    return run_night(spark, delivered_files(spark, folder), target or scratch_folder(spark, "nightly"))[0]


def nightly_job(spark: SparkSession, folder: str, target: str) -> None:
    """The nightly run as a scheduled job: it ends in failure if any rule failed, after all is stored."""
    raise_on_failure(run_night(spark, delivered_files(spark, folder), target)[1])
