"""The jobs stated in plain SQL (DuckDB dialect) over the landing tables.

These are independent restatements of the rules, used by the test-suite to
check the Spark jobs: each constant is a complete query over views named after
the landing tables (``order_feed``, ``feed_deliveries``, ``stored_*``).  Audit
timestamps are left out, since they carry the run time.  Global
``row_number()`` windows are fine here: these queries only run on test-sized
data, unlike the jobs they check.
"""

from __future__ import annotations

from salesmart.schemas import NA_TOKENS, REQUIRED_COLUMNS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NA_LIST = ", ".join(_quote(t) for t in NA_TOKENS)
_REQ_LIST = "[" + ", ".join(_quote(c) for c in REQUIRED_COLUMNS) + "]"


def _na(col: str) -> str:
    return f"CASE WHEN {col} IN ({_NA_LIST}) THEN NULL ELSE {col} END"


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({col}, '%m/%d/%Y')::DATE END"
    )


def _num(col: str) -> str:
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _int(col: str) -> str:
    v = _num(col)
    return f"CASE WHEN ({v}) > -2147483649 AND ({v}) < 2147483648 THEN CAST(trunc({v}) AS INTEGER) END"


def _ratio(n: str, d: str, places: int = 4) -> str:
    ni = f"CAST(({n}) * 10000 AS HUGEINT)"
    di = f"CAST(({d}) * 10000 AS HUGEINT)"
    s = 10 ** places
    return (
        f"(CAST(sign({ni}) * sign({di}) * ((2 * abs({ni}) * {s} + abs({di})) // (2 * abs({di}))) AS DOUBLE) / {s})"
    )


_TEXT = ", ".join(f"{_na(c)} AS {c}" for c in REQUIRED_COLUMNS)
_TYPED = {
    "order_date": _date("order_date"), "ship_date": _date("ship_date"), "sales": _num("sales"),
    "quantity": _int("quantity"), "discount": _num("discount"), "profit": _num("profit"),
}
_TYPED_COLS = ", ".join(f"{_TYPED.get(c, c)} AS {c}" for c in REQUIRED_COLUMNS)
_CORRUPT = " OR ".join(f"{c} IS NULL" for c in ("order_date", "ship_date", "sales", "quantity", "profit"))
_STAGED_COLS = ", ".join(REQUIRED_COLUMNS)

# Shared definitions: deliveries, header check, typed lines, staging, cleaning.
FEED_CTES = f"""
deliv AS (
  SELECT delivery_id, any_value(file_name) AS file_name, any_value(delivered_at) AS delivered_at,
         any_value(header) AS header, any_value(declared_lines) AS declared_lines
  FROM feed_deliveries GROUP BY delivery_id),
hdr AS (
  SELECT delivery_id, file_name,
         list_transform(string_split(header, ','), lambda x: replace(lower(x), ' ', '_')) AS normalized_header
  FROM deliv),
chk AS (
  SELECT delivery_id, file_name, normalized_header,
         list_sort(list_filter({_REQ_LIST}, lambda c: NOT list_contains(normalized_header, c))) AS missing_columns
  FROM hdr),
chk2 AS (SELECT *, len(missing_columns) = 0 AS accepted FROM chk),
txt AS (
  SELECT f.delivery_id, f.line_no, d.delivered_at, {_TEXT}
  FROM order_feed f JOIN deliv d USING (delivery_id) JOIN chk2 c USING (delivery_id) WHERE c.accepted),
typed AS (SELECT delivery_id, line_no, delivered_at, {_TYPED_COLS} FROM txt),
staged AS (
  SELECT row_number() OVER (ORDER BY delivered_at, delivery_id, line_no) AS row_id, {_STAGED_COLS}
  FROM typed WHERE NOT ({_CORRUPT})),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_id) AS rn
  FROM staged WHERE sales IS NOT NULL AND profit IS NOT NULL),
clean AS (
  SELECT row_id, order_id, order_date, ship_date, customer_id, region, state, category, sub_category,
         product_id, sales, quantity, coalesce(discount, 0.0) AS discount, profit,
         CAST(month(order_date) AS INTEGER) AS order_month, CAST(year(order_date) AS INTEGER) AS order_year,
         CASE WHEN sales = 0 THEN 0.0 ELSE CAST(printf('%.4f', profit / sales) AS DOUBLE) END AS profit_margin
  FROM kept WHERE rn = 1)
"""

FRESH_DIM_CTES = """
dim_customer AS (
  SELECT row_number() OVER (ORDER BY first_row) AS customer_sk, customer_id
  FROM (SELECT customer_id, min(row_id) AS first_row FROM clean WHERE customer_id IS NOT NULL GROUP BY 1)),
dim_product AS (
  SELECT row_number() OVER (ORDER BY first_row) AS product_sk, product_id, f.c AS category, f.s AS sub_category
  FROM (SELECT product_id, min(row_id) AS first_row, arg_min({'c': category, 's': sub_category}, row_id) AS f
        FROM clean WHERE product_id IS NOT NULL GROUP BY 1)),
dim_region AS (
  SELECT row_number() OVER (ORDER BY first_row) AS region_sk, region, state
  FROM (SELECT region, state, min(row_id) AS first_row FROM clean WHERE region IS NOT NULL GROUP BY 1, 2))
"""

DAILY_DIM_CTES = """
cust_new AS (
  SELECT customer_id, min(row_id) AS first_row FROM clean c
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_dim_customer s WHERE s.customer_id = c.customer_id)
  GROUP BY 1),
dim_customer AS (
  SELECT customer_sk, customer_id FROM stored_dim_customer
  UNION ALL
  SELECT (SELECT coalesce(max(customer_sk), 0) FROM stored_dim_customer) + row_number() OVER (ORDER BY first_row), customer_id
  FROM cust_new),
prod_new AS (
  SELECT product_id, min(row_id) AS first_row, arg_min({'c': category, 's': sub_category}, row_id) AS f FROM clean c
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_dim_product s WHERE s.product_id = c.product_id)
  GROUP BY 1),
dim_product AS (
  SELECT product_sk, product_id, category, sub_category FROM stored_dim_product
  UNION ALL
  SELECT (SELECT coalesce(max(product_sk), 0) FROM stored_dim_product) + row_number() OVER (ORDER BY first_row),
         product_id, f.c, f.s
  FROM prod_new),
reg_new AS (
  SELECT region, state, min(row_id) AS first_row FROM clean c
  WHERE region IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stored_dim_region s WHERE s.region = c.region AND s.state IS NOT DISTINCT FROM c.state)
  GROUP BY 1, 2),
dim_region AS (
  SELECT region_sk, region, state FROM stored_dim_region
  UNION ALL
  SELECT (SELECT coalesce(max(region_sk), 0) FROM stored_dim_region) + row_number() OVER (ORDER BY first_row), region, state
  FROM reg_new)
"""

FACT_CTES = """
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, d AS full_date,
         CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
  FROM (SELECT order_date AS d FROM clean UNION SELECT ship_date FROM clean) WHERE d IS NOT NULL),
fact AS (
  SELECT row_number() OVER (ORDER BY l.row_id) AS sale_sk, l.order_id, c.customer_sk, p.product_sk, r.region_sk,
         CAST(year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date) AS INTEGER) AS date_sk,
         l.order_date, l.ship_date, l.sales, l.quantity, l.discount, l.profit, l.profit_margin,
         l.order_month, l.order_year
  FROM clean l
  LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  LEFT JOIN dim_region r ON l.region = r.region AND l.state IS NOT DISTINCT FROM r.state),
cells AS (
  SELECT f.order_date AS agg_date, r.region, p.category,
         sum(CAST(f.sales AS DECIMAL(28,4))) AS s_sales, sum(CAST(f.profit AS DECIMAL(28,4))) AS s_profit,
         sum(CAST(f.discount AS DECIMAL(28,4))) AS s_discount, count(*) AS n_lines,
         count(DISTINCT f.order_id) AS n_orders
  FROM fact f JOIN dim_region r USING (region_sk) JOIN dim_product p USING (product_sk)
  GROUP BY 1, 2, 3),
summary AS (
  SELECT row_number() OVER (ORDER BY agg_date NULLS FIRST, region NULLS FIRST, category NULLS FIRST) AS agg_sk,
         agg_date, region, category,
         CAST(round(s_sales, 2) AS DOUBLE) AS total_sales, CAST(round(s_profit, 2) AS DOUBLE) AS total_profit,
         CAST(n_orders AS BIGINT) AS total_orders,
         """ + _ratio("s_discount", "n_lines") + """ AS avg_discount,
         CASE WHEN s_sales = 0 THEN 0.0 ELSE """ + _ratio("s_profit", "s_sales") + """ END AS profit_margin
  FROM cells)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


FRESH = _with(FEED_CTES, FRESH_DIM_CTES, FACT_CTES)
DAILY = _with(FEED_CTES, DAILY_DIM_CTES, FACT_CTES)

READ_FEED_LINES = _with(FEED_CTES) + "SELECT delivery_id, line_no, " + ", ".join(REQUIRED_COLUMNS) + " FROM txt"
FEED_HEADER_CHECK = _with(FEED_CTES) + "SELECT delivery_id, file_name, normalized_header, missing_columns, accepted FROM chk2"
PARSE_FEED_DATES = (
    "SELECT delivery_id, line_no, order_date AS order_date_text, "
    + _date(_na("order_date")) + " AS order_date, ship_date AS ship_date_text, "
    + _date(_na("ship_date")) + " AS ship_date FROM order_feed"
)
PARSE_FEED_NUMBERS = (
    "SELECT delivery_id, line_no, " + _num(_na("sales")) + " AS sales, " + _int(_na("quantity")) + " AS quantity, "
    + _num(_na("discount")) + " AS discount, " + _num(_na("profit")) + " AS profit FROM order_feed"
)
INGEST_ORDER_FEED = _with(FEED_CTES) + "SELECT * FROM staged"
CORRUPT_LINES = _with(FEED_CTES) + (
    "SELECT t.delivery_id, t.line_no, list_filter(["
    + ", ".join(f"CASE WHEN y.{c} IS NULL THEN '{c}' END" for c in ("order_date", "ship_date", "sales", "quantity", "profit"))
    + "], lambda x: x IS NOT NULL) AS reasons, [" + ", ".join(f"t.{c}" for c in REQUIRED_COLUMNS) + "] AS raw_fields "
    "FROM txt t JOIN typed y USING (delivery_id, line_no) WHERE " + " OR ".join(
        f"y.{c} IS NULL" for c in ("order_date", "ship_date", "sales", "quantity", "profit"))
)
CLEAN_SALES_LINES = _with(FEED_CTES) + "SELECT * FROM clean"
QUALITY_GATE = _with(FEED_CTES) + """
, k AS (SELECT order_id, product_id, count(*) AS n FROM staged GROUP BY 1, 2),
t AS (SELECT count(*) AS total_rows,
             coalesce(count(*) FILTER (WHERE sales IS NULL) / nullif(count(*), 0), 0.0) AS null_pct_sales,
             coalesce(count(*) FILTER (WHERE profit IS NULL) / nullif(count(*), 0), 0.0) AS null_pct_profit,
             coalesce(count(*) FILTER (WHERE order_date IS NULL) / nullif(count(*), 0), 0.0) AS null_pct_order_date,
             coalesce(count(*) FILTER (WHERE customer_id IS NULL) / nullif(count(*), 0), 0.0) AS null_pct_customer_id,
             count(*) FILTER (WHERE sales < 0) AS negative_sales FROM staged),
d AS (SELECT count(*) AS duplicate_groups FROM k WHERE n > 1)
SELECT CAST(total_rows AS BIGINT) AS total_rows, total_rows >= 100 AS row_count_ok, null_pct_sales, null_pct_profit,
       null_pct_order_date, null_pct_customer_id, CAST(duplicate_groups AS BIGINT) AS duplicate_groups,
       duplicate_groups = 0 AS duplicates_ok, CAST(negative_sales AS BIGINT) AS negative_sales,
       negative_sales = 0 AS sales_ok,
       total_rows >= 100 AND negative_sales = 0 AND null_pct_sales <= 0.05 AND null_pct_profit <= 0.05
         AND null_pct_order_date <= 0.05 AND null_pct_customer_id <= 0.05 AS overall_pass
FROM t, d"""

DIM_CUSTOMER_BUILD = FRESH + "SELECT * FROM dim_customer"
DIM_PRODUCT_BUILD = FRESH + "SELECT * FROM dim_product"
DIM_REGION_BUILD = FRESH + "SELECT * FROM dim_region"
DIM_DATE_BUILD = FRESH + "SELECT * FROM dim_date"
MERGE_DIM_CUSTOMER = DAILY + "SELECT * FROM dim_customer"
MERGE_DIM_PRODUCT = DAILY + "SELECT * FROM dim_product"
MERGE_DIM_REGION = DAILY + "SELECT * FROM dim_region"
FACT_SALES_BUILD = FRESH + "SELECT * FROM fact"
FACT_SALES_DAILY = DAILY + "SELECT * FROM fact"
SALES_SUMMARY = FRESH + "SELECT * FROM summary"
DAILY_SALES_SUMMARY = DAILY + "SELECT * FROM summary"
SALES_SUMMARY_CELLS = FRESH + (
    "SELECT agg_date, region, category, total_sales, total_profit, total_orders, avg_discount, profit_margin FROM summary")
SALES_STAR_LINES = FRESH + """
SELECT f.sale_sk, f.order_id, f.order_date, c.customer_id, p.product_id, p.category, p.sub_category, r.region, r.state,
       d.day_name, d.is_weekend, f.sales, f.quantity, f.discount, f.profit
FROM fact f JOIN dim_customer c USING (customer_sk) JOIN dim_product p USING (product_sk)
JOIN dim_region r USING (region_sk) JOIN dim_date d USING (date_sk)"""

DAILY_REVENUE_BY_REGION = FRESH + "SELECT agg_date, region, total_sales, total_profit FROM summary ORDER BY agg_date"
CATEGORY_REVENUE = FRESH + (
    "SELECT category, CAST(sum(CAST(total_sales AS DECIMAL(28,4))) AS DOUBLE) AS revenue FROM summary "
    "GROUP BY 1 ORDER BY revenue DESC, category")
TOP_CUSTOMERS = FRESH + (
    "SELECT c.customer_id, count(*) AS orders, CAST(sum(CAST(f.sales AS DECIMAL(28,4))) AS DOUBLE) AS total "
    "FROM fact f JOIN dim_customer c USING (customer_sk) GROUP BY 1 ORDER BY total DESC, customer_id LIMIT 20")
KPI_TOTALS = FRESH + (
    "SELECT CAST(round(sum(CAST(sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS total_revenue, "
    "CAST(round(sum(CAST(profit AS DECIMAL(28,4))), 2) AS DOUBLE) AS total_profit, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, "
    + _ratio("sum(CAST(discount AS DECIMAL(28,4)))", "count(*)") + " AS avg_discount FROM fact")
MONTHLY_TREND = FRESH + (
    "SELECT strftime(order_date, '%Y-%m') AS month, CAST(round(sum(CAST(sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue, "
    "CAST(round(sum(CAST(profit AS DECIMAL(28,4))), 2) AS DOUBLE) AS profit FROM fact GROUP BY 1 ORDER BY 1")
DAILY_TREND = FRESH + (
    "SELECT order_date, CAST(round(sum(CAST(sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue, "
    "CAST(round(sum(CAST(profit AS DECIMAL(28,4))), 2) AS DOUBLE) AS profit FROM fact GROUP BY 1 ORDER BY 1")
CATEGORY_PERFORMANCE = FRESH + (
    "SELECT p.category, CAST(round(sum(CAST(f.sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue, "
    "CAST(round(sum(CAST(f.profit AS DECIMAL(28,4))), 2) AS DOUBLE) AS profit "
    "FROM fact f JOIN dim_product p USING (product_sk) GROUP BY 1 "
    "ORDER BY sum(CAST(f.sales AS DECIMAL(28,4))) DESC, p.category")
REGION_REVENUE = FRESH + (
    "SELECT r.region, CAST(round(sum(CAST(f.sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue "
    "FROM fact f JOIN dim_region r USING (region_sk) GROUP BY 1 ORDER BY r.region")
TOP_SUBCATEGORIES = FRESH + (
    "SELECT p.sub_category, CAST(round(sum(CAST(f.sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue "
    "FROM fact f JOIN dim_product p USING (product_sk) GROUP BY 1 "
    "ORDER BY sum(CAST(f.sales AS DECIMAL(28,4))) DESC, p.sub_category NULLS LAST LIMIT 10")
TOP_PRODUCTS = FRESH + (
    "SELECT p.product_id, p.category, CAST(round(sum(CAST(f.sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue, "
    "CAST(round(sum(CAST(f.profit AS DECIMAL(28,4))), 2) AS DOUBLE) AS profit, CAST(sum(f.quantity) AS BIGINT) AS units "
    "FROM fact f JOIN dim_product p USING (product_sk) GROUP BY 1, 2 "
    "ORDER BY sum(CAST(f.sales AS DECIMAL(28,4))) DESC, p.product_id LIMIT 10")
CUSTOMER_PURCHASE_PROFILE = FRESH + (
    "SELECT c.customer_id, count(*) AS lines, count(DISTINCT f.order_id) AS orders, "
    "CAST(round(sum(CAST(f.sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue, "
    "CAST(round(sum(CAST(f.profit AS DECIMAL(28,4))), 2) AS DOUBLE) AS profit, "
    "min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date, "
    + _ratio("sum(CAST(f.sales AS DECIMAL(28,4)))", "count(DISTINCT f.order_id)", 2) + " AS avg_order_value "
    "FROM fact f JOIN dim_customer c USING (customer_sk) GROUP BY 1")
DUPLICATE_LINE_GROUPS = _with(FEED_CTES) + """
, g AS (SELECT * FROM staged WHERE sales IS NOT NULL AND profit IS NOT NULL),
k AS (SELECT order_id, product_id, count(*) AS lines, min(row_id) AS kept_row_id FROM g GROUP BY 1, 2 HAVING count(*) > 1),
kv AS (SELECT k.*, g.order_date, g.ship_date, g.customer_id, g.region, g.state, g.category, g.sub_category, g.sales,
              g.quantity, g.discount, g.profit FROM k JOIN g ON g.row_id = k.kept_row_id)
SELECT kv.order_id, kv.product_id, CAST(kv.lines AS BIGINT) AS lines, kv.kept_row_id, CAST(kv.lines - 1 AS BIGINT) AS discarded,
       bool_or(""" + " OR ".join(f"g.{c} IS DISTINCT FROM kv.{c}" for c in (
    "order_date", "ship_date", "customer_id", "region", "state", "category", "sub_category", "sales", "quantity",
    "discount", "profit")) + """) AS values_differ
FROM kv JOIN g ON g.order_id IS NOT DISTINCT FROM kv.order_id AND g.product_id IS NOT DISTINCT FROM kv.product_id
GROUP BY kv.order_id, kv.product_id, kv.lines, kv.kept_row_id"""
PRODUCT_CATEGORY_CONFLICTS = _with(FEED_CTES) + """
, l AS (SELECT * FROM clean WHERE product_id IS NOT NULL),
f AS (SELECT product_id, arg_min({'c': category, 's': sub_category}, row_id) AS k, count(*) AS lines,
             count(DISTINCT {'c': category, 's': sub_category}) AS pairs FROM l GROUP BY 1)
SELECT f.product_id, CAST(f.pairs AS BIGINT) AS pairs, f.k.c AS kept_category, f.k.s AS kept_sub_category,
       CAST(f.lines AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.category IS DISTINCT FROM f.k.c OR l.sub_category IS DISTINCT FROM f.k.s) AS BIGINT)
         AS conflicting_lines
FROM f JOIN l USING (product_id) WHERE f.pairs > 1 GROUP BY f.product_id, f.pairs, f.k, f.lines"""
RECATEGORISED_PRODUCTS = _with(FEED_CTES) + """
, f AS (SELECT product_id, arg_min({'c': category, 's': sub_category}, row_id) AS k FROM clean
        WHERE product_id IS NOT NULL GROUP BY 1)
SELECT s.product_id, s.product_sk, s.category AS stored_category, s.sub_category AS stored_sub_category,
       f.k.c AS feed_category, f.k.s AS feed_sub_category
FROM stored_dim_product s JOIN f USING (product_id)
WHERE s.category IS DISTINCT FROM f.k.c OR s.sub_category IS DISTINCT FROM f.k.s"""
DELIVERY_RECONCILIATION = _with(FEED_CTES) + """
, ty AS (SELECT delivery_id, """ + _TYPED_COLS + """ FROM (SELECT delivery_id, """ + _TEXT + """ FROM order_feed)),
per AS (SELECT delivery_id, count(*) AS received, count(*) FILTER (WHERE """ + _CORRUPT + """) AS bad FROM ty GROUP BY 1)
SELECT c.delivery_id, c.file_name, d.declared_lines, CAST(coalesce(p.received, 0) AS BIGINT) AS received_lines,
       CAST(CASE WHEN c.accepted THEN 0 ELSE coalesce(p.received, 0) END AS BIGINT) AS rejected_lines,
       CAST(CASE WHEN c.accepted THEN coalesce(p.bad, 0) ELSE 0 END AS BIGINT) AS corrupt_lines,
       CAST(CASE WHEN c.accepted THEN coalesce(p.received, 0) - coalesce(p.bad, 0) ELSE 0 END AS BIGINT) AS staged_lines,
       CASE WHEN d.declared_lines IS NULL THEN NULL ELSE d.declared_lines = coalesce(p.received, 0) END AS count_ok
FROM chk2 c JOIN deliv d USING (delivery_id) LEFT JOIN per p USING (delivery_id)"""
APPROX_MONTHLY_ORDERS = FRESH + (
    "SELECT strftime(f.order_date, '%Y-%m') AS month, r.region, count(*) AS exact_lines, "
    "count(DISTINCT f.order_id) AS approx_orders FROM fact f JOIN dim_region r USING (region_sk) GROUP BY 1, 2")
SUMMARY_UPSERT = DAILY + """
, s AS (SELECT * FROM stored_sales_summary),
m AS (SELECT s.agg_sk, s.agg_date, s.region, s.category,
             coalesce(i.total_sales, s.total_sales) AS total_sales, coalesce(i.total_profit, s.total_profit) AS total_profit,
             CASE WHEN i.agg_date IS NULL THEN s.total_orders ELSE i.total_orders END AS total_orders,
             CASE WHEN i.agg_date IS NULL THEN s.avg_discount ELSE i.avg_discount END AS avg_discount,
             CASE WHEN i.agg_date IS NULL THEN s.profit_margin ELSE i.profit_margin END AS profit_margin
      FROM s LEFT JOIN summary i ON s.agg_date = i.agg_date AND s.region = i.region AND s.category = i.category),
n AS (SELECT i.* FROM summary i WHERE NOT EXISTS (
        SELECT 1 FROM s WHERE s.agg_date = i.agg_date AND s.region = i.region AND s.category = i.category))
SELECT agg_sk, agg_date, region, category, total_sales, total_profit, total_orders, avg_discount, profit_margin FROM m
UNION ALL
SELECT (SELECT max(agg_sk) FROM s) + row_number() OVER (ORDER BY agg_date NULLS FIRST, region NULLS FIRST, category NULLS FIRST),
       agg_date, region, category,
       total_sales, total_profit, total_orders, avg_discount, profit_margin FROM n"""

_TABLE_SOURCES = (("dim_customer", "dim_customer"), ("dim_product", "dim_product"), ("dim_region", "dim_region"),
                  ("dim_date", "dim_date"), ("fact_sales", "fact"), ("agg_sales_summary", "summary"))


def _counts(with_staging: bool) -> str:
    sources = ((("stg_sales", "staged"),) if with_staging else ()) + _TABLE_SOURCES
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {cte}" for name, cte in sources)


BUILD_WAREHOUSE = DAILY + _counts(False)
INITIAL_LOAD = FRESH + _counts(True)
DAILY_LOAD = DAILY + _counts(True)

ROW_RECONCILIATION = _with(FEED_CTES) + """
, r AS (SELECT count(*) AS lines_read,
               count(*) FILTER (WHERE delivery_id NOT IN (SELECT delivery_id FROM chk2 WHERE accepted)) AS lines_rejected
        FROM order_feed),
c AS (SELECT count(*) AS lines_corrupt FROM typed WHERE """ + _CORRUPT + """),
s AS (SELECT count(*) AS lines_staged FROM staged),
k AS (SELECT count(*) AS facts_loaded FROM clean)
SELECT CAST(lines_read AS BIGINT) AS lines_read, CAST(lines_rejected AS BIGINT) AS lines_rejected,
       CAST(lines_corrupt AS BIGINT) AS lines_corrupt, CAST(lines_staged AS BIGINT) AS lines_staged,
       CAST(lines_staged - facts_loaded AS BIGINT) AS lines_removed, CAST(facts_loaded AS BIGINT) AS facts_loaded,
       lines_read = lines_rejected + lines_corrupt + lines_staged AS balanced
FROM r, c, s, k"""

REVENUE_RECONCILIATION = FRESH + """
, parts AS (
  SELECT 'facts' AS breakdown, 1 AS groups, count(*) AS lines, sum(CAST(sales AS DECIMAL(28,4))) AS total FROM fact
  UNION ALL
  SELECT 'month', count(*), sum(n), sum(t) FROM (
    SELECT strftime(order_date, '%Y-%m') AS g, count(*) AS n, sum(CAST(sales AS DECIMAL(28,4))) AS t FROM fact GROUP BY 1)
  UNION ALL
  SELECT 'category', count(*), sum(n), sum(t) FROM (
    SELECT p.category AS g, count(*) AS n, sum(CAST(f.sales AS DECIMAL(28,4))) AS t
    FROM fact f JOIN dim_product p USING (product_sk) GROUP BY 1)
  UNION ALL
  SELECT 'region', count(*), sum(n), sum(t) FROM (
    SELECT r.region AS g, count(*) AS n, sum(CAST(f.sales AS DECIMAL(28,4))) AS t
    FROM fact f JOIN dim_region r USING (region_sk) GROUP BY 1)
  UNION ALL
  SELECT 'summary', (SELECT count(*) FROM summary),
         (SELECT count(*) FROM fact f JOIN dim_product p USING (product_sk) JOIN dim_region r USING (region_sk)),
         (SELECT sum(CAST(total_sales AS DECIMAL(28,4))) FROM summary))
SELECT breakdown, CAST(groups AS BIGINT) AS groups, CAST(lines AS BIGINT) AS lines,
       CAST(round(total, 2) AS DOUBLE) AS total_sales,
       abs(coalesce(total, 0) - coalesce((SELECT total FROM parts WHERE breakdown = 'facts'), 0)) <= 0.005 * groups
         AS matches_facts
FROM parts"""

_REPLAY_FEED = FEED_CTES.replace(
    f"""staged AS (
  SELECT row_number() OVER (ORDER BY delivered_at, delivery_id, line_no) AS row_id, {_STAGED_COLS}
  FROM typed WHERE NOT ({_CORRUPT})),""",
    f"""good AS (SELECT * FROM typed WHERE NOT ({_CORRUPT})),
gate AS (
  SELECT delivery_id FROM good GROUP BY delivery_id
  HAVING count(*) >= 100 AND count(*) FILTER (WHERE sales < 0) = 0
     AND count(*) FILTER (WHERE sales IS NULL) / count(*) <= 0.05
     AND count(*) FILTER (WHERE profit IS NULL) / count(*) <= 0.05
     AND count(*) FILTER (WHERE order_date IS NULL) / count(*) <= 0.05
     AND count(*) FILTER (WHERE customer_id IS NULL) / count(*) <= 0.05),
staged AS (
  SELECT row_number() OVER (ORDER BY delivered_at, delivery_id, line_no) AS row_id, {_STAGED_COLS}
  FROM good WHERE delivery_id IN (SELECT delivery_id FROM gate)),""")
assert _REPLAY_FEED != FEED_CTES
REPLAY_DELIVERIES = (
    "SELECT agg_date, region, category, total_sales, total_profit, total_orders, avg_discount, profit_margin FROM ("
    + SUMMARY_UPSERT.replace(FEED_CTES.strip(), _REPLAY_FEED.strip()) + ")"
)

CONSTRAINT_AUDIT = DAILY + """
, sm AS (SELECT * FROM summary),
rows AS (
  SELECT 'dim_customer' AS table_name, 'null_key' AS check_name,
         count(*) FILTER (WHERE customer_sk IS NULL OR customer_id IS NULL) AS v FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'duplicate_key',
         (SELECT count(*) FROM (SELECT customer_sk FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_product', 'null_key', count(*) FILTER (WHERE product_sk IS NULL OR product_id IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_product', 'duplicate_key',
         (SELECT count(*) FROM (SELECT product_sk FROM dim_product GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT product_id FROM dim_product GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_region', 'null_key', count(*) FILTER (WHERE region_sk IS NULL OR region IS NULL) FROM dim_region
  UNION ALL SELECT 'dim_region', 'duplicate_key',
         (SELECT count(*) FROM (SELECT region_sk FROM dim_region GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT region, state FROM dim_region GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'null_key', count(*) FILTER (WHERE date_sk IS NULL OR full_date IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'duplicate_key',
         (SELECT count(*) FROM (SELECT date_sk FROM dim_date GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT full_date FROM dim_date GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sales', 'null_key', count(*) FILTER (WHERE sale_sk IS NULL OR order_id IS NULL) FROM fact
  UNION ALL SELECT 'fact_sales', 'duplicate_key',
         (SELECT count(*) FROM (SELECT sale_sk FROM fact GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'agg_sales_summary', 'null_key',
         count(*) FILTER (WHERE agg_sk IS NULL OR agg_date IS NULL OR region IS NULL OR category IS NULL) FROM sm
  UNION ALL SELECT 'agg_sales_summary', 'duplicate_key',
         (SELECT count(*) FROM (SELECT agg_sk FROM sm GROUP BY 1 HAVING count(*) > 1))
       + (SELECT count(*) FROM (SELECT agg_date, region, category FROM sm GROUP BY 1, 2, 3 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_sales', 'orphan_key',
         (SELECT count(DISTINCT customer_sk) FROM fact WHERE customer_sk IS NOT NULL
            AND customer_sk NOT IN (SELECT customer_sk FROM dim_customer))
       + (SELECT count(DISTINCT product_sk) FROM fact WHERE product_sk IS NOT NULL
            AND product_sk NOT IN (SELECT product_sk FROM dim_product))
       + (SELECT count(DISTINCT region_sk) FROM fact WHERE region_sk IS NOT NULL
            AND region_sk NOT IN (SELECT region_sk FROM dim_region))
       + (SELECT count(DISTINCT date_sk) FROM fact WHERE date_sk IS NOT NULL
            AND date_sk NOT IN (SELECT date_sk FROM dim_date)))
SELECT table_name, check_name AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM rows"""


def _init_listing() -> str:
    from salesmart.schemas import WAREHOUSE_TABLES

    values = []
    for table, schema in WAREHOUSE_TABLES.items():
        for i, f in enumerate(schema.fields):
            values.append(f"('{table}', '{f.name}', {i + 1}, '{f.dataType.simpleString()}', {str(f.nullable).lower()})")
    return ("SELECT * FROM (VALUES " + ", ".join(values) +
            ") AS t(table_name, column_name, position, data_type, nullable)")


INIT_WAREHOUSE = _init_listing()

LATE_LINES = _with(FEED_CTES) + """
, deliv2 AS (SELECT delivery_id, any_value(sender) AS sender, any_value(business_date) AS business_date
           FROM feed_deliveries GROUP BY delivery_id),
w AS (
  SELECT delivery_id, sender,
         (SELECT max(e.business_date) FROM deliv2 e WHERE e.sender = d.sender AND e.business_date < d.business_date)
           + 1 AS window_start
  FROM deliv2 d),
l AS (SELECT w.sender, greatest(coalesce(datediff('day', s.order_date, w.window_start), 0), 0) AS days_late
      FROM typed s JOIN w USING (delivery_id) WHERE NOT (""" + _CORRUPT + """))
SELECT sender,
       CASE WHEN days_late = 0 THEN 'on_time' WHEN days_late <= 7 THEN '1-7' WHEN days_late <= 30 THEN '8-30'
            WHEN days_late <= 90 THEN '31-90' ELSE '91+' END AS band,
       CAST(count(*) AS BIGINT) AS lines, CAST(max(days_late) AS INTEGER) AS max_days_late
FROM l GROUP BY 1, 2"""

CHANNEL_DELIVERY_HEALTH = DELIVERY_RECONCILIATION.replace(
    "SELECT c.delivery_id, c.file_name, d.declared_lines,",
    "SELECT c.delivery_id, c.accepted, c.file_name, d.declared_lines,", 1)
CHANNEL_DELIVERY_HEALTH = "WITH rec AS (" + CHANNEL_DELIVERY_HEALTH + """),
m AS (SELECT delivery_id, any_value(sender) AS sender, any_value(business_date) AS business_date,
             any_value(delivered_at) AS delivered_at, count(*) AS n FROM feed_deliveries GROUP BY 1)
SELECT m.sender, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(m.n) AS BIGINT) AS manifest_rows,
       CAST(count(*) FILTER (WHERE NOT r.accepted) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE regexp_matches(r.file_name, '_v2\\.[^/]*$')) AS BIGINT) AS resends,
       CAST(count(*) FILTER (WHERE r.declared_lines IS NULL) AS BIGINT) AS missing_trailer,
       CAST(count(*) FILTER (WHERE r.received_lines < r.declared_lines) AS BIGINT) AS short_deliveries,
       CAST(count(*) FILTER (WHERE m.delivered_at > CAST(m.business_date + 2 AS TIMESTAMP)) AS BIGINT) AS late_arrivals,
       CAST(sum(r.received_lines) AS BIGINT) AS lines_received, CAST(sum(r.corrupt_lines) AS BIGINT) AS lines_corrupt,
       CAST(sum(r.staged_lines) AS BIGINT) AS lines_staged
FROM rec r JOIN m USING (delivery_id) GROUP BY m.sender"""

RESEND_CHANGES = """
WITH d AS (SELECT delivery_id, any_value(sender) AS sender, any_value(file_name) AS file_name,
                  any_value(delivered_at) AS delivered_at FROM feed_deliveries GROUP BY 1),
r AS (SELECT delivery_id AS resend_id, sender, file_name, delivered_at,
             regexp_replace(file_name, '_v2(\\.[^/.]*)$', '\\1') AS base
      FROM d WHERE regexp_matches(file_name, '_v2\\.[^/.]*$')),
pairs AS (SELECT r.resend_id, r.file_name, arg_min(o.delivery_id, (o.delivered_at, o.delivery_id)) AS original_id
          FROM r JOIN d o ON o.sender = r.sender AND o.file_name = r.base AND o.delivered_at < r.delivered_at
          GROUP BY 1, 2),
t AS (SELECT delivery_id, line_no, """ + ", ".join(f"{_na(c)} AS {c}" for c in ("order_id", "product_id", "sales", "quantity", "discount", "profit")) + """
      FROM order_feed),
t2 AS (SELECT *, row_number() OVER (PARTITION BY delivery_id, order_id, product_id ORDER BY line_no) AS occ FROM t),
o AS (SELECT p.resend_id, t2.* FROM t2 JOIN pairs p ON t2.delivery_id = p.original_id),
n AS (SELECT p.resend_id, t2.* FROM t2 JOIN pairs p ON t2.delivery_id = p.resend_id),
b AS (SELECT coalesce(o.resend_id, n.resend_id) AS resend_id, o.line_no IS NOT NULL AS in_o, n.line_no IS NOT NULL AS in_n,
             (o.sales IS DISTINCT FROM n.sales OR o.quantity IS DISTINCT FROM n.quantity
              OR o.discount IS DISTINCT FROM n.discount OR o.profit IS DISTINCT FROM n.profit) AS changed
      FROM o FULL OUTER JOIN n ON o.resend_id = n.resend_id AND o.order_id IS NOT DISTINCT FROM n.order_id
        AND o.product_id IS NOT DISTINCT FROM n.product_id AND o.occ = n.occ),
c AS (SELECT resend_id, count(*) FILTER (WHERE in_o) AS original_lines, count(*) FILTER (WHERE in_n) AS resend_lines,
             count(*) FILTER (WHERE in_o AND in_n) AS matched_lines,
             count(*) FILTER (WHERE in_o AND in_n AND changed) AS changed_lines,
             count(*) FILTER (WHERE in_o AND NOT in_n) AS missing_lines,
             count(*) FILTER (WHERE in_n AND NOT in_o) AS added_lines FROM b GROUP BY 1)
SELECT p.resend_id AS delivery_id, p.file_name, p.original_id AS original_delivery_id,
       CAST(coalesce(original_lines, 0) AS BIGINT) AS original_lines, CAST(coalesce(resend_lines, 0) AS BIGINT) AS resend_lines,
       CAST(coalesce(matched_lines, 0) AS BIGINT) AS matched_lines, CAST(coalesce(changed_lines, 0) AS BIGINT) AS changed_lines,
       CAST(coalesce(missing_lines, 0) AS BIGINT) AS missing_lines, CAST(coalesce(added_lines, 0) AS BIGINT) AS added_lines
FROM pairs p LEFT JOIN c USING (resend_id)"""


CUSTOMER_COHORTS = FRESH + """
, known AS (SELECT * FROM fact WHERE customer_sk IS NOT NULL),
born AS (SELECT customer_sk, min(order_date) AS d0 FROM known GROUP BY 1),
size AS (SELECT strftime(d0, '%Y-%m') AS cohort_month, count(*) AS cohort_customers FROM born GROUP BY 1),
cell AS (
  SELECT strftime(d0, '%Y-%m') AS cohort_month, CAST(date_diff('month', d0, order_date) AS INTEGER) AS months_since,
         count(DISTINCT customer_sk) AS active_customers, count(DISTINCT order_id) AS orders,
         CAST(round(sum(CAST(sales AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue
  FROM known JOIN born USING (customer_sk) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, active_customers, orders, revenue,
       """ + _ratio("active_customers", "cohort_customers") + """ AS retention
FROM cell JOIN size USING (cohort_month)"""

PRODUCTS_BOUGHT_TOGETHER = FRESH + """
, b AS (SELECT DISTINCT order_id, product_id FROM fact JOIN dim_product USING (product_sk) WHERE order_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
pair AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
         FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, together AS orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       together * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM pair JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b"""

DELIVERY_LOAD_LOG = _with(_REPLAY_FEED) + """
, src AS (SELECT delivery_id, row_number() OVER (ORDER BY delivered_at, delivery_id, line_no) AS row_id
          FROM good WHERE delivery_id IN (SELECT delivery_id FROM gate)),
won AS (SELECT c.*, s.delivery_id FROM clean c JOIN src s USING (row_id)),
cust AS (SELECT arg_min(delivery_id, row_id) AS delivery_id FROM won WHERE customer_id IS NOT NULL
           AND customer_id NOT IN (SELECT customer_id FROM stored_dim_customer) GROUP BY customer_id),
prod AS (SELECT arg_min(delivery_id, row_id) AS delivery_id FROM won WHERE product_id IS NOT NULL
           AND product_id NOT IN (SELECT product_id FROM stored_dim_product) GROUP BY product_id),
reg AS (SELECT arg_min(delivery_id, row_id) AS delivery_id FROM won w WHERE region IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM stored_dim_region s WHERE s.region = w.region AND s.state IS NOT DISTINCT FROM w.state)
        GROUP BY region, state)
SELECT row_number() OVER (ORDER BY d.delivered_at, d.delivery_id) AS load_no, d.delivery_id, d.file_name,
       CASE WHEN NOT c.accepted THEN 'header_rejected'
            WHEN d.delivery_id NOT IN (SELECT delivery_id FROM gate) THEN 'gate_failed' ELSE 'loaded' END AS outcome,
       (SELECT count(*) FROM good g WHERE g.delivery_id = d.delivery_id) AS staged_lines,
       (SELECT count(*) FROM won g WHERE g.delivery_id = d.delivery_id) AS new_facts,
       (SELECT count(*) FROM cust g WHERE g.delivery_id = d.delivery_id) AS new_customers,
       (SELECT count(*) FROM prod g WHERE g.delivery_id = d.delivery_id) AS new_products,
       (SELECT count(*) FROM reg g WHERE g.delivery_id = d.delivery_id) AS new_regions
FROM deliv d JOIN chk2 c USING (delivery_id)"""

_KPIS = ("total_sales", "total_profit", "total_orders", "avg_discount", "profit_margin")
_STAYING = FRESH.replace("JOIN chk2 c USING (delivery_id) WHERE c.accepted)", """JOIN chk2 c USING (delivery_id)
  WHERE c.accepted AND f.delivery_id NOT IN (SELECT delivery_id FROM withdrawn))""").replace("txt AS (", """sent AS (
  SELECT d.delivery_id, d.file_name, d.delivered_at,
         CASE WHEN d.file_name LIKE '%\\_v2.csv' ESCAPE '\\' THEN regexp_replace(d.file_name, '_v2[.]csv$', '.csv') END AS corrects
  FROM deliv d JOIN chk2 c USING (delivery_id) WHERE c.accepted),
ranked AS (SELECT *, row_number() OVER (PARTITION BY corrects ORDER BY delivered_at DESC, delivery_id DESC) AS r
           FROM sent WHERE corrects IS NOT NULL),
withdrawn AS (SELECT delivery_id FROM ranked WHERE r > 1
              UNION SELECT delivery_id FROM sent WHERE file_name IN (SELECT corrects FROM ranked)),
txt AS (""", 1)
RESTATE_CORRECTED_FILES = f"""
SELECT agg_date, region, category, {", ".join(f"o.{k} AS old_{k}" for k in _KPIS)}, {", ".join(f"n.{k} AS new_{k}" for k in _KPIS)}
FROM ({SALES_SUMMARY}) o FULL JOIN ({_STAYING}SELECT * FROM summary) n USING (agg_date, region, category)
WHERE {" OR ".join(f"o.{k} IS DISTINCT FROM n.{k}" for k in _KPIS)}"""


_CELL_FACTS = """
, cell_facts AS (SELECT f.*, r.region, p.category FROM fact f JOIN dim_region r USING (region_sk) JOIN dim_product p USING (product_sk))"""

#: The exact counts that the stored order counters estimate.
ORDER_COUNT_ROLLUPS = FRESH + _CELL_FACTS + """,
spread AS (SELECT unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period, region, category, order_id FROM cell_facts)
SELECT period, grouping(region) = 1 AS all_regions, region, grouping(category) = 1 AS all_categories, category,
       count(*) AS lines, count(DISTINCT order_id) AS orders
FROM spread GROUP BY GROUPING SETS ((period, region, category), (period, region), (period, category), (period))"""

#: The exact numbers of customers that the overlap report estimates, and those in either group.
CUSTOMER_OVERLAP = FRESH + """
, g AS (
  SELECT DISTINCT 'region' AS kind, region AS name, customer_sk FROM fact JOIN dim_region USING (region_sk) WHERE customer_sk IS NOT NULL
  UNION SELECT 'category', category, customer_sk FROM fact JOIN dim_product USING (product_sk) WHERE customer_sk IS NOT NULL AND category IS NOT NULL
  UNION SELECT 'month', strftime(order_date, '%Y-%m'), customer_sk FROM fact WHERE customer_sk IS NOT NULL),
n AS (SELECT kind, name, count(*) AS n FROM g GROUP BY ALL),
shared AS (SELECT a.kind, a.name AS a, b.name AS b, count(*) AS common FROM g a JOIN g b ON a.kind = b.kind AND a.customer_sk = b.customer_sk AND a.name < b.name GROUP BY ALL)
SELECT a.kind, a.name AS group_a, b.name AS group_b, a.n AS customers_a, b.n AS customers_b, coalesce(common, 0) AS common
FROM n a JOIN n b ON a.kind = b.kind AND a.name < b.name LEFT JOIN shared s ON s.kind = a.kind AND s.a = a.name AND s.b = b.name"""

#: Products and orders of the facts from which frequent sets are counted.
BASKETS = FRESH + "SELECT DISTINCT order_id, product_id FROM fact JOIN dim_product USING (product_sk) WHERE order_id IS NOT NULL"

#: Weekly revenue by region and category, in which breaks are searched.
WEEKLY_REVENUE = FRESH + _CELL_FACTS + """
SELECT region, category, date_trunc('week', order_date)::DATE AS week, sum(CAST(sales AS DECIMAL(28,4)))::DOUBLE AS revenue
FROM cell_facts GROUP BY ALL ORDER BY ALL"""


SHIPPING_TIMES = FRESH + """
, waits AS (SELECT strftime(order_date, '%Y-%m') AS month, region, state, date_diff('day', order_date, ship_date) AS days
            FROM fact JOIN dim_region USING (region_sk))
SELECT month, region, state, count(*) AS lines, count(*) FILTER (days < 0) AS impossible_lines,
       CAST(quantile_cont(days, 0.5) FILTER (days >= 0) AS DOUBLE) AS median_days,
       CAST(quantile_disc(days, 0.9) FILTER (days >= 0) AS INTEGER) AS p90_days, CAST(max(days) FILTER (days >= 0) AS INTEGER) AS max_days
FROM waits GROUP BY month, region, state"""
