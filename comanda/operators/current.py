"""Pick one version of each business key.

Deliveries repeat rows and supersede earlier versions of a key.  The current
version is the row with the latest ``(loaded_at, src_file, src_row)``; the
first landing is the row with the earliest.  Both are expressed as a grouped
``max``/``min`` over a struct whose leading fields are the ordering columns.

Spark sorts the rows of a task for such an aggregate.  Rows therefore go to
their key's task first and are sorted there only, in tasks whose number grows
with the table.  Keys that hold very many rows are combined before the shuffle
instead of being sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.session import bounded_tasks

DELIVERY_ORDER = ("loaded_at", "src_file", "src_row")

#: Rows that one task sorts: some 140 MB of full order rows.
TASK_ROWS = 250_000
#: Groups of keys whose rows are counted to find keys that would fill a task alone.
KEY_GROUPS = 4096


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    row = (F.max(packed) if latest else F.min(packed)).alias("__row")
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    sizes = dict(tuple(r) for r in df.groupBy(group).count().collect())  # at most KEY_GROUPS rows
    rows = sum(sizes.values())
    tasks = bounded_tasks(df.sparkSession, rows, TASK_ROWS)
    number = [tasks] if tasks else []
    crowded = [g for g, n in sizes.items() if n > TASK_ROWS // 2 + 2 * rows // KEY_GROUPS]
    picked = df.where(~group.isin(crowded)).repartition(*number, *keys).groupBy(*keys).agg(row)
    if crowded:
        picked = picked.unionByName(df.where(group.isin(crowded)).groupBy(*keys).agg(row))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in [*order, *payload]]).select(
        *df.columns
    )


def latest_per_key(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (the latest landing)."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order, latest=True)


def first_per_key(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """One row per key: the row that is least in ``order`` (the first landing)."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order, latest=False)
