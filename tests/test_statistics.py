"""Stored column statistics against exact ones, however rows are dealt to deliveries."""

import bisect
import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from comanda.sources import statistics

SCHEMA = "loaded_at timestamp, code string, amount decimal(10,2), size int, nothing string"


def test_bounds_hold_for_any_split_and_old_rows_stay_unread(spark, scratch):
    rng = random.Random(8)
    codes = ["often"] * 500 + ["sometimes"] * 45 + [f"c{i}" for i in range(2500)]
    values = [(rng.choice(codes), Decimal(rng.randint(0, 100)) / 4, None if i % 3 else i, None) for i in range(6000)]
    for days in (1, 7):
        rows = [(dt.datetime(2023, 1, 1 + i % days), *v) for i, v in enumerate(values)]
        store = f"{scratch}/{days}"
        for day in range(days):
            df = spark.createDataFrame([r for r in rows if r[0].day <= day + 1], SCHEMA)
            statistics.add_deliveries(df, store)
            statistics.add_deliveries(df, store)
        stored = spark.read.parquet(store)
        assert stored.count() == 5 * days
        found = {r.column_name: r for r in statistics.combined_statistics(stored).collect()}
        for i, name in enumerate(["loaded_at", "code", "amount", "size", "nothing"]):
            cells = [r[i] for r in rows if r[i] is not None]
            r = found[name]
            assert r.value_count == len(cells) and abs(r.distinct_est - len(set(cells))) <= 0.05 * len(set(cells))
            assert (r.q1 is not None) == (name in ("amount", "size")) and (r.frequent_values is not None) == (name in ("code", "nothing"))
            for share, value in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
                if value is not None:
                    ranks = sorted(map(float, cells))
                    low, high = bisect.bisect_left(ranks, value) + 1, bisect.bisect_right(ranks, value)
                    assert low <= high and low - 0.01 * len(cells) <= share * len(cells) <= high + 0.01 * len(cells)
        share = {v: n / len(values) for v, n in Counter(v[0] for v in values).items()}
        often = found["code"].frequent_values
        assert {v for v, s in share.items() if s > 0.01} <= set(often) and all(share[v] >= 0.005 for v in often)
        assert found["nothing"].frequent_values == []


def test_tables_without_rows_have_columns_too(spark):
    empty = statistics.delivery_statistics(spark.createDataFrame([], SCHEMA))
    found = statistics.combined_statistics(empty).collect()
    assert sorted((r.column_name, r.value_count, r.distinct_est, r.q1) for r in found) == [
        (c, 0, 0.0, None) for c in ("amount", "code", "loaded_at", "nothing", "size")
    ]
