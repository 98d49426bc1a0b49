"""Reference SQL (DuckDB dialect) for the warehouse models, used as a test oracle.

Each statement reads only the raw sheet tables ``order_sheet``, ``sale_sheet``
and ``staff_sheet`` (registered as views) and states the model declaratively,
independently of the DataFrame implementation.  DuckDB returns DOUBLE for
decimal division and averages, so exact decimal results are computed as
half-away-from-zero integer ratios instead.
"""

from __future__ import annotations


def half_up(num: str, den: str, places: int, out: str) -> str:
    """SQL for num / den rounded half away from zero to ``places`` decimals, as ``out``.

    NULL when ``den`` is NULL or 0.  Works on exact integers (HUGEINT), so there
    is no binary floating point anywhere.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(NULLIF(({den}), 0) AS HUGEINT)"
    units = (
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d}))))"
    )
    scale = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST({scale} AS DECIMAL({places + 1},{places})) AS {out})"


def cents(expr: str) -> str:
    """An exact integer count of hundredths for a 2-place decimal expression."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def parse_date(col: str) -> str:
    """The four accepted date layouts; anything else is NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({col}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y/%m/%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '\\d{{8}}') THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END)"
    )


def translate(col: str, mapping: dict[str, str]) -> str:
    """Case- and accent-insensitive label translation; other values unchanged."""
    arms = " ".join(
        f"WHEN strip_accents(lower({col})) = strip_accents(lower('{k}')) THEN '{v}'"
        for k, v in mapping.items()
    )
    return f"(CASE {arms} ELSE {col} END)"


_STATUS = {"Entregado": "Delivered", "Cancelado": "Cancelled", "En preparación": "In Preparation",
           "En camino": "On The Way"}
_PAYMENT = {"Tarjeta Crédito": "Credit Card", "Tarjeta Débito": "Debit Card",
            "Yape/Plin": "Mobile Payment", "Efectivo": "Cash"}
_CHANNEL = {"Local": "In-Store", "Telefono": "Phone"}
_ROLE = {"Cajero": "Cashier", "Delivery": "Delivery Driver", "Atención al cliente": "Customer Service",
         "Supervisor de turno": "Shift Supervisor", "Gerente de sede": "Branch Manager", "Cocinero": "Cook"}
_SHIFT = {"Mañana (8-16h)": "Morning (8-16h)", "Tarde (14-22h)": "Afternoon (14-22h)",
          "Noche (18-02h)": "Night (18-02h)"}

_LATEST = "ORDER BY loaded_at DESC, src_file DESC, src_row DESC"

WAREHOUSE_CTES = f"""
landed_orders AS (SELECT * FROM order_sheet WHERE src_row > 1 AND order_id IS NOT NULL),
landed_sales AS (SELECT * FROM sale_sheet WHERE src_row > 1 AND sale_id IS NOT NULL),
landed_staff AS (SELECT * FROM staff_sheet WHERE src_row > 1 AND employee_id IS NOT NULL),
cur_orders AS (SELECT * FROM landed_orders
               QUALIFY row_number() OVER (PARTITION BY order_id {_LATEST}) = 1),
cur_sales AS (SELECT * FROM landed_sales
              QUALIFY row_number() OVER (PARTITION BY sale_id {_LATEST}) = 1),
cur_staff AS (SELECT * FROM landed_staff
              QUALIFY row_number() OVER (PARTITION BY employee_id {_LATEST}) = 1),
ods_orders AS (
  SELECT order_id, CAST(branch_id AS BIGINT) branch_id, CAST(channel_id AS BIGINT) channel_id,
    CAST(status_id AS BIGINT) status_id, CAST(product_id AS BIGINT) product_id,
    CAST(employee_id AS BIGINT) employee_id, CAST(payment_method_id AS BIGINT) payment_method_id,
    {parse_date('order_date')} order_date, CAST(year AS BIGINT) "year", CAST(month AS BIGINT) "month",
    CAST("quarter" AS BIGINT) "quarter", branch_name, channel_name,
    {translate('order_status', _STATUS)} order_status, product_name,
    {translate('payment_method', _PAYMENT)} payment_method,
    {translate('channel_name', _CHANNEL)} channel_name_en,
    CAST(quantity AS BIGINT) quantity, unit_price, discount_pct, subtotal,
    CAST(preparation_time_min AS BIGINT) preparation_time_min, kpi_avg_ticket, kpi_service_time_min,
    kpi_cancellation_rate, loaded_at
  FROM cur_orders),
ods_sales AS (
  SELECT sale_id, order_id, CAST(branch_id AS BIGINT) branch_id, CAST(channel_id AS BIGINT) channel_id,
    CAST(product_id AS BIGINT) product_id, CAST(payment_method_id AS BIGINT) payment_method_id,
    {parse_date('sale_date')} sale_date, CAST(year AS BIGINT) "year", CAST(month AS BIGINT) "month",
    CAST("quarter" AS BIGINT) "quarter", branch_name, {translate('channel_name', _CHANNEL)} channel_name,
    product_name, {translate('payment_method', _PAYMENT)} payment_method,
    CAST(quantity_sold AS BIGINT) quantity_sold, unit_price, discount_pct, gross_revenue, net_revenue,
    production_cost, kpi_gross_margin_pct, kpi_net_revenue, kpi_avg_ticket, loaded_at
  FROM cur_sales),
ods_employees AS (
  SELECT employee_id, CAST(branch_id AS BIGINT) branch_id, CAST(role_id AS BIGINT) role_id,
    CAST(shift_id AS BIGINT) shift_id, first_name, last_name, first_name || ' ' || last_name full_name,
    branch_name, {translate('role_name', _ROLE)} role_name, {translate('shift_name', _SHIFT)} shift_name,
    {parse_date('hire_date')} hire_date, base_salary, years_experience, annual_absence_days,
    CAST(orders_attended AS BIGINT) orders_attended, customer_rating, kpi_productivity,
    kpi_satisfaction, kpi_attendance_pct, loaded_at
  FROM cur_staff),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) date_key, d full_date, dayofmonth(d) day_of_month,
    dayofweek(d) + 1 day_of_week_number, dayname(d) day_name, weekofyear(d) week_of_year,
    month(d) month_number, monthname(d) month_name, quarter(d) quarter_number,
    'Q' || quarter(d) quarter_name, year(d) "year",
    CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END is_weekend,
    CASE WHEN dayofweek(d) NOT IN (0, 6) THEN 1 ELSE 0 END is_weekday
  FROM (SELECT CAST(range AS DATE) d FROM range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 DAY))),
dim_restaurant AS (
  SELECT row_number() OVER (ORDER BY branch_id NULLS FIRST, branch_name NULLS FIRST) restaurant_key,
    branch_id, branch_name, DATE '2022-01-01' valid_from, DATE '9999-12-31' valid_to, 1 is_current
  FROM (SELECT DISTINCT branch_id, branch_name FROM ods_orders)),
dim_employee AS (
  SELECT row_number() OVER (ORDER BY employee_id) employee_key, employee_id, first_name, last_name,
    full_name, branch_id, branch_name, role_id, role_name, shift_id, shift_name, hire_date, base_salary,
    years_experience, DATE '2022-01-01' valid_from, DATE '9999-12-31' valid_to, 1 is_current
  FROM ods_employees),
dim_menu_item AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST) menu_item_key,
    product_id, product_name,
    CASE WHEN lower(product_name) LIKE '%burger%' THEN 'Burger'
         WHEN lower(product_name) LIKE '%combo%' THEN 'Combo'
         WHEN lower(product_name) LIKE '%drink%' THEN 'Drink'
         WHEN lower(product_name) LIKE '%fries%' THEN 'Sides'
         WHEN lower(product_name) LIKE '%chicken%' THEN 'Chicken'
         WHEN lower(product_name) LIKE '%salad%' THEN 'Salad'
         WHEN lower(product_name) LIKE '%dessert%' THEN 'Dessert'
         ELSE 'Other' END product_category,
    1 is_available
  FROM (SELECT DISTINCT product_id, product_name FROM ods_orders)),
fact_orders AS (
  SELECT row_number() OVER (ORDER BY o.order_id, r.restaurant_key NULLS FIRST, e.employee_key NULLS FIRST,
      m.menu_item_key NULLS FIRST)
      order_key,
    d.date_key, r.restaurant_key, e.employee_key, m.menu_item_key, o.order_id, o.quantity, o.unit_price,
    o.discount_pct,
    CAST(round(o.unit_price * o.quantity * o.discount_pct * CAST(0.01 AS DECIMAL(3,2)), 2)
         AS DECIMAL(10,2)) discount_amount,
    o.subtotal, o.preparation_time_min, o.kpi_avg_ticket, o.kpi_service_time_min,
    o.kpi_cancellation_rate, o.order_status, o.payment_method, o.channel_name_en channel_name, o.loaded_at
  FROM ods_orders o
  LEFT JOIN dim_date d ON d.full_date = o.order_date
  LEFT JOIN dim_restaurant r ON r.branch_id = o.branch_id AND r.is_current = 1
  LEFT JOIN dim_employee e ON e.employee_id = CAST(o.employee_id AS VARCHAR) AND e.is_current = 1
  LEFT JOIN dim_menu_item m ON m.product_id = o.product_id),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY s.sale_id, r.restaurant_key NULLS FIRST, m.menu_item_key NULLS FIRST) sale_key,
    d.date_key, r.restaurant_key, m.menu_item_key, s.sale_id, s.order_id, s.quantity_sold, s.unit_price,
    s.discount_pct, s.gross_revenue, s.net_revenue, s.production_cost,
    CAST(round(s.net_revenue - s.production_cost, 2) AS DECIMAL(10,2)) gross_profit,
    s.kpi_gross_margin_pct, s.kpi_net_revenue, s.kpi_avg_ticket, s.payment_method, s.channel_name,
    s.loaded_at
  FROM ods_sales s
  LEFT JOIN dim_date d ON d.full_date = s.sale_date
  LEFT JOIN dim_restaurant r ON r.branch_id = s.branch_id AND r.is_current = 1
  LEFT JOIN dim_menu_item m ON m.product_id = s.product_id)
"""


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{body}"


ODS_ORDERS_SQL = _with("SELECT * FROM ods_orders")
ODS_SALES_SQL = _with("SELECT * FROM ods_sales")
ODS_EMPLOYEES_SQL = _with("SELECT * FROM ods_employees")
DIM_RESTAURANT_SQL = _with("SELECT * FROM dim_restaurant")
DIM_EMPLOYEE_SQL = _with("SELECT * FROM dim_employee")
DIM_MENU_ITEM_SQL = _with("SELECT * FROM dim_menu_item")
FACT_ORDERS_SQL = _with("SELECT * FROM fact_orders")
FACT_SALES_SQL = _with("SELECT * FROM fact_sales")

MART_SALES_CTES = f"""
, sales_monthly AS (
  SELECT d."year", d.month_number, d.month_name, d.quarter_number, d.quarter_name, r.branch_name,
    sum(f.gross_revenue) monthly_gross_revenue, sum(f.net_revenue) monthly_net_revenue,
    sum(f.gross_profit) monthly_gross_profit, sum(f.quantity_sold) monthly_quantity_sold,
    count(f.sale_id) monthly_transaction_count,
    {half_up('sum(f.kpi_gross_margin_pct * 100)', 'count(f.kpi_gross_margin_pct) * 100', 6, 'DECIMAL(9,6)')}
      avg_gross_margin_pct
  FROM fact_sales f
  LEFT JOIN dim_date d ON d.date_key = f.date_key
  LEFT JOIN dim_restaurant r ON r.restaurant_key = f.restaurant_key
  GROUP BY ALL),
sales_win AS (
  SELECT *,
    sum(monthly_net_revenue) OVER (PARTITION BY branch_name ORDER BY "year" NULLS FIRST,
      month_number NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) running_total_revenue,
    lag(monthly_net_revenue) OVER (PARTITION BY branch_name ORDER BY "year" NULLS FIRST,
      month_number NULLS FIRST) prev_month_revenue,
    rank() OVER (PARTITION BY "year", month_number ORDER BY monthly_net_revenue DESC NULLS LAST)
      branch_revenue_rank,
    percent_rank() OVER (ORDER BY monthly_net_revenue ASC NULLS FIRST) pr
  FROM sales_monthly),
mart_sales AS (
SELECT "year", month_number, month_name, quarter_number, quarter_name, branch_name,
  monthly_gross_revenue, monthly_net_revenue, monthly_gross_profit, monthly_quantity_sold,
  monthly_transaction_count, avg_gross_margin_pct, running_total_revenue, prev_month_revenue,
  {half_up(f"({cents('monthly_net_revenue')} - {cents('prev_month_revenue')}) * 100", cents('prev_month_revenue'), 2, 'DECIMAL(20,2)')}
    mom_growth_pct,
  branch_revenue_rank, round_even(pr * 10000, 0) / 10000 revenue_percentile
FROM sales_win)"""

MART_SALES_SQL = _with(MART_SALES_CTES + "\nSELECT * FROM mart_sales")

MART_OPERATIONS_CTES = f"""
, ops_daily AS (
  SELECT d.full_date, d."year", d.month_number, d.month_name, d.week_of_year, d.day_name, d.is_weekend,
    r.branch_name, count(f.order_id) daily_order_count, sum(f.subtotal) daily_revenue,
    {half_up('sum(f.preparation_time_min)', 'count(f.preparation_time_min)', 4, 'DECIMAL(24,4)')}
      avg_prep_time_min,
    count(*) FILTER (WHERE f.order_status = 'Cancelled') cancelled_orders,
    count(*) FILTER (WHERE f.order_status = 'Delivered') delivered_orders
  FROM fact_orders f
  LEFT JOIN dim_date d ON d.date_key = f.date_key
  LEFT JOIN dim_restaurant r ON r.restaurant_key = f.restaurant_key
  GROUP BY ALL),
ops_win AS (
  SELECT *,
    sum(daily_order_count) OVER w7 s7, count(daily_order_count) OVER w7 c7,
    sum(CAST(avg_prep_time_min * 10000 AS HUGEINT)) OVER w7 p7, count(avg_prep_time_min) OVER w7 pc7,
    sum(daily_order_count) OVER (PARTITION BY branch_name ORDER BY full_date NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) running_total_orders,
    rank() OVER (PARTITION BY full_date ORDER BY daily_revenue DESC NULLS LAST) daily_revenue_rank
  FROM ops_daily
  WINDOW w7 AS (PARTITION BY branch_name ORDER BY full_date NULLS FIRST
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
mart_operations AS (
SELECT full_date, "year", month_number, month_name, week_of_year, day_name, is_weekend, branch_name,
  daily_order_count, daily_revenue, avg_prep_time_min, cancelled_orders, delivered_orders,
  {half_up('s7', 'c7', 2, 'DECIMAL(24,2)')} orders_7day_moving_avg,
  running_total_orders, daily_revenue_rank,
  {half_up('p7', 'pc7 * 10000', 2, 'DECIMAL(28,2)')} prep_time_7day_moving_avg
FROM ops_win)"""

MART_OPERATIONS_SQL = _with(MART_OPERATIONS_CTES + "\nSELECT * FROM mart_operations")

MART_HR_CTES = f"""
, hr_per_emp AS (
  SELECT e.employee_id, e.full_name, e.role_name, e.shift_name, e.branch_name, e.hire_date,
    e.base_salary, e.years_experience,
    count(f.order_id) total_orders_handled, sum(f.subtotal) total_revenue_generated,
    {half_up(cents('sum(f.subtotal)'), 'count(f.subtotal) * 100', 6, 'DECIMAL(14,6)')} avg_order_value,
    {half_up('sum(f.preparation_time_min)', 'count(f.preparation_time_min)', 4, 'DECIMAL(24,4)')}
      avg_prep_time_min,
    {half_up("100 * count(*) FILTER (WHERE f.order_status = 'Cancelled')", 'count(f.order_id)', 2, 'DECIMAL(20,2)')}
      cancellation_rate_pct,
    {half_up("100 * count(*) FILTER (WHERE f.order_status = 'Delivered')", 'count(f.order_id)', 2, 'DECIMAL(20,2)')}
      delivery_success_rate_pct
  FROM fact_orders f LEFT JOIN dim_employee e ON e.employee_key = f.employee_key
  GROUP BY ALL),
hr_win AS (
  SELECT *,
    rank() OVER (PARTITION BY branch_name ORDER BY total_revenue_generated DESC NULLS LAST) revenue_rank_in_branch,
    rank() OVER (PARTITION BY branch_name ORDER BY total_orders_handled DESC NULLS LAST) orders_rank_in_branch,
    row_number() OVER (PARTITION BY branch_name ORDER BY total_revenue_generated DESC NULLS LAST,
      employee_id ASC NULLS FIRST) rn,
    ntile(4) OVER (ORDER BY total_revenue_generated DESC NULLS LAST, employee_id ASC NULLS FIRST) q,
    sum({cents('total_revenue_generated')}) OVER (PARTITION BY branch_name) bsum,
    count(total_revenue_generated) OVER (PARTITION BY branch_name) bcnt
  FROM hr_per_emp),
mart_hr AS (
SELECT employee_id, full_name, role_name, shift_name, branch_name, hire_date, base_salary,
  years_experience, total_orders_handled, total_revenue_generated, avg_order_value, avg_prep_time_min,
  cancellation_rate_pct, delivery_success_rate_pct, revenue_rank_in_branch, orders_rank_in_branch,
  CASE WHEN rn = 1 THEN 1 ELSE 0 END is_top_performer,
  CASE q WHEN 1 THEN 'Top 25%' WHEN 2 THEN 'Upper Middle 25%' WHEN 3 THEN 'Lower Middle 25%'
         WHEN 4 THEN 'Bottom 25%' END performance_quartile_label,
  {half_up('bsum', 'bcnt', 0, 'DECIMAL(38,0)')} * CAST(0.01 AS DECIMAL(3,2)) branch_avg_revenue,
  {half_up(f"{cents('total_revenue_generated')} * bcnt - bsum", 'bcnt', 0, 'DECIMAL(38,0)')}
    * CAST(0.01 AS DECIMAL(3,2)) revenue_vs_branch_avg
FROM hr_win)"""

MART_HR_SQL = _with(MART_HR_CTES + "\nSELECT * FROM mart_hr")
