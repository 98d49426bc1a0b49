import os
import random
import time
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from comanda.operators import current
from comanda.operators import quality as q
from comanda.operators.current import first_per_key, latest_per_key
from comanda.operators.dimension import broadcast_if_small
from comanda.operators.numbering import ntile_rows, number_rows, percent_rank_rows
from comanda.operators.session import bounded_tasks, stored
from comanda.plans import dimensions, marts


def skewed_rows(spark, n=3000, seed=7):
    """Made-up rows where one key holds a third of all rows, plus NULL keys and exact copies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 400):04d}")
        rows.append((key, rnd.randint(0, 50), f"f{rnd.randint(0, 3)}", rnd.randint(1, 30)))
    rows += rows[:25]
    return spark.createDataFrame(rows, "key string, loaded_at int, src_file string, src_row int")


def test_latest_and_first_per_key_match_window(spark):
    df = skewed_rows(spark)
    order = ["loaded_at", "src_file", "src_row"]
    desc = Window.partitionBy("key").orderBy(*[F.col(c).desc() for c in order])
    asc = Window.partitionBy("key").orderBy(*order)
    want_latest = df.withColumn("rn", F.row_number().over(desc)).where("rn = 1").drop("rn")
    want_first = df.withColumn("rn", F.row_number().over(asc)).where("rn = 1").drop("rn")
    assert sorted(map(tuple, latest_per_key(df, "key").collect()), key=str) == sorted(
        map(tuple, want_latest.collect()), key=str)
    assert sorted(map(tuple, first_per_key(df, "key").collect()), key=str) == sorted(
        map(tuple, want_first.collect()), key=str)


def test_number_rows_is_dense_and_ordered_under_skew(spark):
    df = skewed_rows(spark)
    numbered = number_rows(df, [F.col("key").asc_nulls_first(), F.col("loaded_at").desc()], "n",
                           partitions=7)
    pdf = numbered.toPandas()
    assert sorted(pdf["n"]) == list(range(1, len(pdf) + 1))
    ordered = pdf.sort_values("n")
    keys = ordered["key"].fillna("").tolist()
    assert keys == sorted(keys)
    for _, grp in ordered.groupby(ordered["key"].fillna("")):
        assert grp["loaded_at"].is_monotonic_decreasing


def test_ntile_rows_matches_window_ntile(spark):
    for n in (1, 3, 5, 10, 101):
        df = spark.range(n).select(F.col("id"), (F.col("id") * 7 % 5).alias("v"))
        got = ntile_rows(df, 4, [F.col("v").desc(), F.col("id").asc()], "b").orderBy("id")
        want = df.withColumn("b", F.ntile(4).over(Window.orderBy(F.col("v").desc(), "id"))).orderBy("id")
        assert [r.b for r in got.collect()] == [r.b for r in want.collect()], n
    sizes = pd.Series([r.b for r in ntile_rows(spark.range(5), 4, [F.col("id")], "b").collect()])
    assert sizes.value_counts().sort_index().tolist() == [2, 1, 1, 1]


def test_percent_rank_rows_matches_window_percent_rank(spark):
    df = skewed_rows(spark).withColumn("v", F.when(F.col("key") == "hot", F.lit(25)).otherwise(F.col("loaded_at")))
    got = percent_rank_rows(df, "v", "p", partitions=5)
    want = df.withColumn("p", F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_first())))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    nulls = spark.createDataFrame([(None,), (None,), (3,), (1,), (3,)], "v int")
    assert sorted((r.v, r.p) for r in percent_rank_rows(nulls, "v", "p").collect()
                  if r.v is not None) == [(1, 0.5), (3, 0.75), (3, 0.75)]
    assert [r.p for r in percent_rank_rows(spark.range(1), "id", "p").collect()] == [0.0]


def test_broadcast_if_small_hints_only_small_sides(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined = spark.range(1000).join(broadcast_if_small(small, max_rows=50), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString() or \
        "broadcast" in joined._jdf.queryExecution().optimizedPlan().toString().lower()
    assert broadcast_if_small(big, max_rows=50) is big
    assert broadcast_if_small(small, max_bytes=100) is small


def test_quality_rules_catch_planted_defects(spark):
    df = spark.createDataFrame(
        [(1, "Delivered"), (2, "Devuelto"), (2, "Devuelto"), (3, None), (None, "Devuelto"), (4, "x")],
        "id int, status string",
    )
    rules = [
        *q.not_null("t", "tbl", "id", "status"),
        *q.unique("t", "tbl", "id"),
        *q.accepted_values("t", "tbl", "status", ("Delivered", "Cancelled")),
    ]
    report = {(r.column_name, r.rule): r.failures for r in q.evaluate({"tbl": df}, rules).collect()}
    assert report == {("id", "not_null"): 1, ("status", "not_null"): 1, ("id", "unique"): 1,
                      ("status", "accepted_values"): 2}


def test_layers_after_a_failure_are_skipped(spark):
    good = spark.createDataFrame([(1,), (2,)], "id int")
    bad = spark.createDataFrame([(1,), (1,)], "id int")
    built = []

    def tables(df, tag):
        def resolve():
            built.append(tag)
            return {"x": df}
        return resolve

    layers = [("a", tables(good, "a"), q.unique("a", "x", "id")),
              ("b", tables(bad, "b"), q.unique("b", "x", "id")),
              ("c", tables(good, "c"), q.unique("c", "x", "id"))]
    rows = {r.layer: (r.failures, r.status) for r in q.run_layers(spark, layers).collect()}
    assert rows == {"a": (0, "pass"), "b": (1, "fail"), "c": (None, "skipped")}
    assert built == ["a", "b"]


def test_versions_are_picked_in_more_tasks_where_the_table_is_larger(spark, monkeypatch):
    monkeypatch.setattr(current, "TASK_ROWS", 100)
    # Half of all rows have one key.
    key = F.when(F.col("id") % 2 == 0, "often").otherwise(F.concat(F.lit("k"), F.col("id") % 700))
    df = spark.range(5000).select(key.alias("key"), F.col("id").alias("loaded_at"), F.lit("f").alias("src_file"), F.lit(1).alias("src_row"))
    rows = df.groupBy("key").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).collect()
    assert {r.key: r.loaded_at for r in latest_per_key(df, "key").collect()} == {r.key: r["last"] for r in rows}
    assert {r.key: r.loaded_at for r in first_per_key(df, "key").collect()} == {r.key: r["first"] for r in rows}
    assert latest_per_key(df, "key").rdd.getNumPartitions() >= 50


def test_facts_are_numbered_in_more_tasks_where_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "TASK_ROWS", 100)
    keys = [F.lit(1).alias(c) for c in ("restaurant_key", "employee_key", "menu_item_key")]
    facts = spark.range(5000).select(F.format_string("%05d", "id").alias("order_id"), *keys)
    numbered = dimensions.number_orders(facts)
    assert [r.order_key for r in numbered.orderBy("order_id").collect()] == list(range(1, 5001))
    assert len(numbered.inputFiles()) >= 40


def test_rows_per_task_are_bounded_before_all_shuffle_partitions_are_full(spark):
    # The session has eight cores and eight shuffle partitions.
    assert bounded_tasks(spark, 800, 100) is None
    assert bounded_tasks(spark, 801, 100) == 9


def test_orders_are_summed_before_they_meet_their_employee(spark):
    facts = spark.sql("select id % 2 employee_key, id order_id, id subtotal, id preparation_time_min, 'Delivered' order_status from range(9)")
    staff = spark.range(2).select(F.col("id").alias("employee_key"), *[F.col("id").alias(c) for c in marts.EMPLOYEE_ATTRS])
    report = marts.orders_by_employee(facts, staff)
    assert {(r.employee_id, r.total_orders_handled) for r in report.collect()} == {(0, 5), (1, 4)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_numbered_rows_are_stored_compressed(spark):
    df = spark.range(200_000).select(*[F.lit("the same text").alias(f"c{i}") for i in range(10)])
    files = [urlparse(f).path for f in number_rows(df, [F.col("c0")], "n").inputFiles()]
    assert files and sum(os.path.getsize(f) for f in files) < 5_000_000


def test_stored_rows_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffle_files()
    rows = spark.range(10000).groupBy((F.col("id") % 7).alias("k")).count()
    kept = stored(rows, "counts")
    end = time.time() + 20
    while shuffle_files() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before
    # The same rows can be computed again, and the session's own setting is back.
    assert sorted(kept.collect()) == sorted(rows.collect())
    assert shuffle_files() - before
