"""Reference SQL (DuckDB dialect) for the landing jobs, used as a test oracle."""

from __future__ import annotations

from comanda.sources.sheets import ORDERS, SALES, SHEETS, STAFF


def _landing(spec) -> str:
    cols = ", ".join(spec.column_names)
    return f"SELECT {cols} FROM {spec.table} WHERE src_row > 1 AND {spec.key} IS NOT NULL"


LAND_ORDERS_SQL = _landing(ORDERS)
LAND_SALES_SQL = _landing(SALES)
LAND_STAFF_SQL = _landing(STAFF)

LANDED_FILE_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.sheet}' sheet, src_file, loaded_at, count(*) total_rows, "
    f"count(*) FILTER (WHERE src_row > 1) data_rows, max(src_row) max_src_row "
    f"FROM {spec.table} GROUP BY src_file, loaded_at"
    for spec in SHEETS
)

EXTRACT_AND_LAND_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.landing}' table_name, count(*) rows_appended FROM {spec.table} "
    f"WHERE src_row > 1 AND {spec.key} IS NOT NULL"
    for spec in SHEETS
)

PREVIEW_ORDERS_SQL = "SELECT * FROM order_sheet ORDER BY src_file, src_row, loaded_at LIMIT 3"


def profile_sql(columns_by_table: dict[str, list[tuple[str, str]]]) -> str:
    """Profile SQL for tables whose (column, type name) lists are given."""
    parts = []
    for table, cols in columns_by_table.items():
        for name, dtype in cols:
            parts.append(
                f"SELECT '{table}' table_name, '{name}' column_name, '{dtype}' data_type, "
                f"count(*) row_count, count(*) FILTER (WHERE \"{name}\" IS NULL) null_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _sheet_types(spec) -> list[tuple[str, str]]:
    types = dict((n, t.simpleString()) for n, t in spec.columns)
    names = ["src_file", "src_row", *[n for n in spec.column_names if n != "loaded_at"]]
    if spec is STAFF:
        names.insert(names.index("branch_name") + 1, "fk_branch_id")
    types.update({"src_file": "string", "src_row": "int", "fk_branch_id": "int"})
    return [(n, types[n]) for n in names] + [("loaded_at", "timestamp")]


PROFILE_LANDING_SQL = profile_sql({spec.table: _sheet_types(spec) for spec in SHEETS})
