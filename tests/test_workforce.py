"""Turnover and profit per branch, and name variants, worked out by hand on made-up sheets."""

import datetime as dt
import random

from comanda.plans import workforce
from tests.sheets import SALES, STAFF, employee, sale, sheet_frame, write_folder

JAN, FEB, MAR = (dt.datetime(2023, m, 10, 8) for m in (1, 2, 3))


def staff(spark, *snapshots):
    parts = [
        sheet_frame(spark, STAFF, [employee(i, b, "x", salary=s) for i, b, s in rows], src_file=f"e{n}.xlsx", loaded_at=at)
        for n, (at, rows) in enumerate(snapshots)
    ]
    return parts[0].unionByName(parts[1])


def test_turnover_counts_everyone_once(spark, scratch):
    # 1 moves to branch 2, 2 leaves, 3 joins, 4 stays without a branch, 5 is written differently.
    before = [("1", 1, 10), ("2", 1, 10), ("4", None, 10), ("005", 2, 10)]
    after = [("1", 2, 10), ("3", 1, 10), ("4", None, 10), ("5 ", 2, 10)]
    folder = write_folder(scratch, None, None, staff(spark, (JAN, before), (MAR, after)))
    found = {(r.snapshot_date.month, r.branch_id): tuple(r)[2:] for r in workforce.staff_turnover(spark, folder).collect()}
    unknown = (None,) * 5
    assert found == {
        (1, 1): (2, *unknown), (1, 2): (1, *unknown), (1, None): (1, *unknown),
        (3, 1): (1, 1, 1, 0, 1, 50), (3, 2): (2, 0, 0, 1, 0, 0), (3, None): (1, 0, 0, 0, 0, 0),
    }


def test_profit_uses_the_wages_of_the_time(spark, scratch):
    sales = sheet_frame(spark, SALES, [
        sale("A", "P", "2023-01-05", 1, "x", 100, production_cost=40), sale("B", "P", "2022-12-05", 1, "x", 50, production_cost=None),
        sale("C", "P", "2023-02-28", 3, "x", 70, production_cost=10), sale("D", "P", "sin fecha", 1, "x", 999),
    ])
    folder = write_folder(scratch, None, sales, staff(spark, (JAN, [("1", 1, 30), ("2", 2, 20)]), (MAR, [("1", 1, 500)])))
    found = {
        (str(r.month)[:7], r.branch_id): tuple(None if x is None else int(x) for x in tuple(r)[2:])
        for r in workforce.branch_profit_monthly(spark, folder).collect()
    }
    assert found == {
        ("2022-12", 1): (50, 0, None, None, None),
        ("2023-01", 1): (100, 60, 1, 30, 30), ("2023-01", 2): (0, 0, 1, 20, -20),
        ("2023-02", 1): (0, 0, 1, 30, -30), ("2023-02", 2): (0, 0, 1, 20, -20), ("2023-02", 3): (70, 60, 0, 0, 60),
    }


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]
