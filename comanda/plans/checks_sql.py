"""Reference SQL (DuckDB dialect) for the layer checks and the quality suite, used as a test oracle."""

from __future__ import annotations

from comanda.operators.quality import ACCEPTED_VALUES, NOT_NULL, UNIQUE
from comanda.plans.checks import LAYERS, MART_RULES, ODS_RULES, STAGING_RULES, WAREHOUSE_RULES
from comanda.plans.warehouse_sql import (
    MART_HR_CTES,
    MART_OPERATIONS_CTES,
    MART_SALES_CTES,
    WAREHOUSE_CTES,
)

_EXTRA_CTES = """
, stg_orders AS (SELECT * FROM landed_orders),
stg_sales AS (SELECT * FROM landed_sales),
stg_employees AS (SELECT * FROM landed_staff)"""


def _lit(v) -> str:
    return repr(v) if isinstance(v, str) else str(v)


def _failures(r) -> str:
    if r.rule == NOT_NULL:
        return f"(SELECT count(*) FROM {r.table} WHERE {r.column} IS NULL)"
    if r.rule == UNIQUE:
        return (f"(SELECT count(*) FROM (SELECT {r.column} FROM {r.table} WHERE {r.column} IS NOT NULL "
                f"GROUP BY {r.column} HAVING count(*) > 1))")
    assert r.rule == ACCEPTED_VALUES
    values = ", ".join(_lit(v) for v in r.values)
    return f"(SELECT count(DISTINCT {r.column}) FROM {r.table} WHERE {r.column} NOT IN ({values}))"


def _rule_rows(rules) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{r.layer}' layer, '{r.table}' table_name, '{r.column}' column_name, '{r.rule}' rule, "
        f"CAST({_failures(r)} AS BIGINT) failures"
        for r in rules
    )


def _ctes(with_marts: bool) -> str:
    ctes = f"WITH {WAREHOUSE_CTES}{_EXTRA_CTES}"
    if with_marts:
        ctes += MART_SALES_CTES + MART_OPERATIONS_CTES + MART_HR_CTES
    return ctes


def _layer_sql(rules, with_marts: bool = False) -> str:
    return f"""{_ctes(with_marts)}
SELECT *, CASE WHEN failures = 0 THEN 1 ELSE 0 END passed FROM (
{_rule_rows(rules)})"""


CHECK_STAGING_LAYER_SQL = _layer_sql(STAGING_RULES)
CHECK_ODS_LAYER_SQL = _layer_sql(ODS_RULES)
CHECK_WAREHOUSE_LAYER_SQL = _layer_sql(WAREHOUSE_RULES)
CHECK_MART_LAYER_SQL = _layer_sql(MART_RULES, with_marts=True)

_ALL_RULES = [r for _, rules in LAYERS for r in rules]
_ORDER = {name: i for i, (name, _) in enumerate(LAYERS)}

QUALITY_SUITE_SQL = f"""{_ctes(True)}
, counts AS (
{_rule_rows(_ALL_RULES)}),
layer_fail AS (SELECT layer, max(failures) > 0 failed FROM counts GROUP BY layer),
ordered AS (SELECT layer, failed,
  CASE layer {' '.join(f"WHEN '{k}' THEN {v}" for k, v in _ORDER.items())} END pos FROM layer_fail),
first_fail AS (SELECT min(pos) p FROM ordered WHERE failed)
SELECT c.layer, c.table_name, c.column_name, c.rule,
  CASE WHEN o.pos > coalesce((SELECT p FROM first_fail), 99) THEN NULL ELSE c.failures END failures,
  CASE WHEN o.pos > coalesce((SELECT p FROM first_fail), 99) THEN 'skipped'
       WHEN c.failures = 0 THEN 'pass' ELSE 'fail' END status
FROM counts c JOIN ordered o USING (layer)"""
