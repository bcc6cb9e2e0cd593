"""Reference SQL of the named jobs, for DuckDB over the same input tables.

Each constant states, in plain SQL over the views ``staged_orders``,
``staged_items``, ``order_batches`` and ``run_history``, what the job of the
same name returns.  The tests run both and compare the results.  Queries
whose output carries the run's load time leave that column out, since a
clock value cannot be restated.
"""

from __future__ import annotations

# --------------------------------------------------------------- pieces


def _key(*parts: str) -> str:
    return "md5(concat_ws('|', " + ", ".join(f"CAST({p} AS VARCHAR)" for p in parts) + "))"


def _r2(x: str) -> str:
    return f"(round({x} * 100, 0) / 100)"


def _cents(x: str) -> str:
    return f"CAST(round({x} * 100, 0) AS BIGINT)"


_TS = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)'"


SILVER_ORDERS_CTE = f"""
silver_orders AS (
  SELECT {_key('order_id')} AS order_key, order_id, customer_id, CAST(order_date AS DATE) AS order_date,
    CAST(regexp_extract(order_timestamp, {_TS}, 1) || ' ' || regexp_extract(order_timestamp, {_TS}, 2)
         AS TIMESTAMP) AS order_timestamp,
    status, payment_method, shipping_street, shipping_city, shipping_province, shipping_postal_code,
    shipping_address, {_r2('subtotal')} AS subtotal, {_r2('discount_total')} AS discount_total,
    {_r2('tax_total')} AS tax_total, {_r2('shipping_cost')} AS shipping_cost,
    {_r2('total_amount')} AS total_amount, items_count, {_r2('discount_pct')} AS discount_pct,
    {_r2('avg_item_price')} AS avg_item_price
  FROM staged_orders)"""

SILVER_ITEMS_CTE = f"""
silver_items AS (
  SELECT {_key('order_id', 'item_id')} AS item_key, {_key('order_id')} AS order_key, order_id, item_id,
    product_code, product_name, category, quantity, {_r2('unit_price')} AS unit_price,
    {_r2('discount_percentage')} AS discount_percentage, {_r2('discount_amount')} AS discount_amount,
    {_r2('subtotal')} AS subtotal, {_r2('tax_amount')} AS tax_amount, {_r2('total')} AS total
  FROM staged_items)"""

DATE_KEYS_CTE = f"""
dim_date AS (SELECT {_key('d')} AS date_key, d AS order_date FROM (SELECT DISTINCT order_date AS d FROM staged_orders))"""


# ------------------------------------------------------------- queries

BRONZE_ORDERS = "SELECT * EXCLUDE (run_date) FROM staged_orders"
BRONZE_ITEMS = "SELECT * EXCLUDE (run_date) FROM staged_items"

SILVER_ORDERS = f"WITH {SILVER_ORDERS_CTE} SELECT * FROM silver_orders"
SILVER_ITEMS = f"WITH {SILVER_ITEMS_CTE} SELECT * FROM silver_items"

DIM_CUSTOMER = f"""
SELECT {_key('customer_id')} AS customer_key, customer_id, shipping_province AS main_province,
  shipping_city AS main_city
FROM (SELECT DISTINCT customer_id, shipping_province, shipping_city FROM staged_orders)"""

DIM_PRODUCT = f"""
SELECT {_key('product_code')} AS product_key, product_code, product_name, category
FROM (SELECT DISTINCT product_code, product_name, category FROM staged_items)"""


ORDER_KPIS = """
SELECT coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE), 0) AS revenue,
  CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) / count(total_amount) AS DOUBLE) AS avg_ticket,
  CAST(coalesce(sum(items_count), 0) AS BIGINT) AS items_sold,
  coalesce(CAST(sum(CAST(discount_total AS DECIMAL(38, 10))) AS DOUBLE), 0) AS discount_total,
  count(*) AS order_count
FROM staged_orders"""

DELIVERED_ORDERS = """
SELECT run_date, order_id, customer_id, status, total_amount FROM staged_orders WHERE status = 'delivered'"""

DELIVERED_ITEMS = """
SELECT i.run_date, i.order_id, i.item_id, i.product_code, i.quantity, i.total FROM staged_items i
WHERE EXISTS (SELECT 1 FROM staged_orders o
              WHERE o.run_date = i.run_date AND o.order_id = i.order_id AND o.status = 'delivered')"""

DAILY_ORDER_CAP = """
SELECT run_date, order_id, total_amount FROM (
  SELECT run_date, order_id, total_amount,
    row_number() OVER (PARTITION BY run_date ORDER BY order_id ASC, total_amount ASC NULLS LAST) AS rn
  FROM staged_orders) WHERE rn <= 20"""

_DATES = "(SELECT DISTINCT order_date AS d FROM staged_orders)"

DATE_FIELDS = f"""
SELECT d AS order_date, CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
  CAST(day(d) AS BIGINT) AS day, CAST(quarter(d) AS BIGINT) AS quarter FROM {_DATES}"""
WEEKDAY_NUMBER = f"SELECT d AS order_date, CAST(dayofweek(d) AS BIGINT) AS weekday_num FROM {_DATES}"
ISO_WEEK = f"SELECT d AS order_date, CAST(weekofyear(d) AS BIGINT) AS iso_week FROM {_DATES}"


ROUND_HALF_EVEN = """
SELECT unit_price, round_even(unit_price * 100, 0) / 100 AS rounded FROM (SELECT DISTINCT unit_price FROM staged_items)"""
ROUND_HALF_AWAY = f"""
SELECT unit_price, {_r2('unit_price')} AS rounded FROM (SELECT DISTINCT unit_price FROM staged_items)"""

SURROGATE_KEY = f"""
SELECT order_id, item_id, product_code, {_key('order_id', 'item_id', 'product_code')} AS k FROM staged_items"""

PARSE_ORDER_TIMESTAMP = f"""
SELECT order_timestamp,
  CAST(regexp_extract(order_timestamp, {_TS}, 1) || ' ' || regexp_extract(order_timestamp, {_TS}, 2)
       AS TIMESTAMP) AS parsed
FROM (SELECT DISTINCT order_timestamp FROM staged_orders)"""

DATE_KEY_LOOKUP = f"""
WITH {DATE_KEYS_CTE}
SELECT o.run_date, o.order_id, o.order_date, dd.date_key
FROM staged_orders o LEFT JOIN dim_date dd ON o.order_date = dd.order_date"""

LINES_JOIN_ORDERS = """
SELECT i.order_id, i.item_id, i.run_date AS line_run_date, o.run_date AS order_run_date, i.quantity, o.total_amount
FROM staged_items i JOIN staged_orders o ON i.order_id = o.order_id"""

ORPHAN_LINES = """
SELECT run_date, order_id, item_id, product_code, total FROM staged_items i
WHERE NOT EXISTS (SELECT 1 FROM staged_orders o WHERE o.order_id = i.order_id)"""

STAGED_DUPLICATE_ORDERS = """
SELECT order_id, count(*) AS copies, count(DISTINCT run_date) AS run_dates, min(run_date) AS first_run_date,
  max(run_date) AS last_run_date
FROM staged_orders GROUP BY order_id HAVING count(*) > 1"""

LATE_ORDERS_DAILY = """
SELECT run_date, count(*) AS orders, CAST(count(*) FILTER (WHERE order_date < run_date) AS BIGINT) AS late_orders,
  CAST(max(run_date - order_date) FILTER (WHERE order_date < run_date) AS INTEGER) AS max_lag_days,
  CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_dates
FROM staged_orders GROUP BY run_date"""

LOAD_COUNTS = """
SELECT coalesce(h.run_date, n.run_date) AS run_date, coalesce(h.orders, 0) AS orders, coalesce(n.items, 0) AS items
FROM (SELECT run_date, count(*) AS orders FROM staged_orders GROUP BY run_date) h
FULL OUTER JOIN (SELECT run_date, count(*) AS items FROM staged_items GROUP BY run_date) n
ON h.run_date = n.run_date"""

PARQUET_DIRECT_SQL = "SELECT status, count(*) AS orders FROM staged_orders GROUP BY status"

TABLE_FULL_REFRESH = "SELECT run_date, order_id, total_amount FROM staged_orders"

_KEYS = f"""
WITH {SILVER_ORDERS_CTE}, {SILVER_ITEMS_CTE}, {DATE_KEYS_CTE},
keys AS (
  SELECT 'silver_orders' AS table_name, 'order_key' AS column_name, order_key AS v FROM silver_orders
  UNION ALL SELECT 'silver_items', 'item_key', item_key FROM silver_items
  UNION ALL SELECT 'dim_date', 'date_key', date_key FROM dim_date)"""

CHECK_UNIQUE = f"""
{_KEYS}
SELECT table_name, column_name, v AS key_value, count(*) AS occurrences
FROM keys WHERE v IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_NOT_NULL = f"""
{_KEYS}
SELECT table_name, column_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows
FROM keys GROUP BY ALL"""

QUALITY_REPORT = f"""
{_KEYS},
u AS (SELECT table_name, column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS failures
      FROM (SELECT table_name, column_name, v, count(*) AS n FROM keys WHERE v IS NOT NULL GROUP BY ALL)
      GROUP BY ALL),
n AS (SELECT table_name, column_name, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS failures
      FROM keys GROUP BY ALL)
SELECT t.table_name, t.column_name, c.check_name, coalesce(c.failures, 0) AS failures,
  coalesce(c.failures, 0) = 0 AS passed
FROM (SELECT DISTINCT table_name, column_name FROM keys) t
JOIN (SELECT table_name, column_name, 'unique' AS check_name, failures FROM u
      UNION ALL SELECT table_name, column_name, 'not_null', failures FROM n) c
USING (table_name, column_name)"""

DIMENSION_KEY_CONFLICTS = f"""
SELECT 'customer' AS dimension, min(customer_id) AS natural_id, customer_key AS dim_key, count(*) AS variants
FROM ({DIM_CUSTOMER}) GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'product', min(product_code), product_key, count(*)
FROM ({DIM_PRODUCT}) GROUP BY product_key HAVING count(*) > 1"""

_COUNT = "SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


# ----------------------------------------------------- stored responses

_TEXT = "('NULL', 'VARCHAR')"
_NUMBER = "('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT')"
_INTEGER = "('NULL', 'UBIGINT', 'BIGINT')"
_ORDER_KEYS = (
    "['order_id', 'customer_id', 'order_date', 'order_timestamp', 'status', 'payment_method', "
    "'shipping_street', 'shipping_city', 'shipping_province', 'shipping_postal_code', 'shipping_address', "
    "'subtotal', 'discount_total', 'tax_total', 'shipping_cost', 'total_amount', 'items_count', 'items']"
)
_ITEM_KEYS = (
    "['item_id', 'product_code', 'product_name', 'category', 'quantity', 'unit_price', "
    "'discount_percentage', 'discount_amount', 'subtotal', 'tax_amount', 'total']"
)
_ORDER_TYPES = " AND ".join(
    [f"json_type(o, '$.{f}') IN {_TEXT}" for f in (
        "order_id", "customer_id", "order_date", "order_timestamp", "status", "payment_method", "shipping_street",
        "shipping_city", "shipping_province", "shipping_postal_code", "shipping_address")]
    + [f"json_type(o, '$.{f}') IN {_NUMBER}" for f in (
        "subtotal", "discount_total", "tax_total", "shipping_cost", "total_amount")]
    + [f"json_type(o, '$.items_count') IN {_INTEGER}"]
)
_ITEM_TYPES = " AND ".join(
    ["(json_type(i, '$.item_id') IN ('NULL', 'VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT'))"]
    + [f"json_type(i, '$.{f}') IN {_TEXT}" for f in ("product_code", "product_name", "category")]
    + [f"json_type(i, '$.{f}') IN {_NUMBER}" for f in (
        "quantity", "unit_price", "discount_percentage", "discount_amount", "subtotal", "tax_amount", "total")]
)

CHECKED_RESPONSES_CTE = f"""
distinct_batches AS (SELECT DISTINCT ON (response_id) * FROM order_batches),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM distinct_batches),
arrays AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.orders') = 'ARRAY'
                 THEN CAST(json_extract(doc, '$.orders') AS JSON[]) END AS orders
  FROM parsed),
checked AS (
  SELECT response_id, source, run_date, fetched_at, http_status, orders,
    CASE
      WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
      WHEN doc IS NULL THEN 'malformed_json'
      WHEN orders IS NULL THEN 'missing_orders'
      WHEN list_bool_or(list_transform(orders, lambda o:
             coalesce(json_type(o) <> 'OBJECT' OR NOT list_has_all(json_keys(o), {_ORDER_KEYS}), true)
             OR coalesce(list_bool_or(list_transform(
                  CASE WHEN json_type(o, '$.items') = 'ARRAY' THEN CAST(json_extract(o, '$.items') AS JSON[]) END,
                  lambda i: coalesce(json_type(i) <> 'OBJECT' OR NOT list_has_all(json_keys(i), {_ITEM_KEYS}), true))),
                false))) THEN 'missing_key'
      WHEN list_bool_or(list_transform(orders, lambda o: coalesce(json_type(o, '$.items') <> 'ARRAY', true)))
           THEN 'items_not_array'
      WHEN list_bool_or(list_transform(orders, lambda o: NOT ({_ORDER_TYPES})
             OR coalesce(list_bool_or(list_transform(CAST(json_extract(o, '$.items') AS JSON[]),
                  lambda i: NOT ({_ITEM_TYPES}))), false))) THEN 'bad_type'
    END AS reason
  FROM arrays)"""

VALID_ORDERS_CTE = f"""
{CHECKED_RESPONSES_CTE},
valid AS (SELECT * FROM checked WHERE reason IS NULL),
orders AS (
  SELECT response_id, source, run_date, fetched_at, CAST(pos AS INTEGER) AS order_pos, orders[pos] AS o
  FROM (SELECT *, unnest(generate_series(1, len(orders))) AS pos FROM valid))"""

_HEADER_FIELDS = """
  json_extract_string(o, '$.order_id') AS order_id, json_extract_string(o, '$.customer_id') AS customer_id,
  json_extract_string(o, '$.order_date') AS order_date,
  json_extract_string(o, '$.order_timestamp') AS order_timestamp, json_extract_string(o, '$.status') AS status,
  json_extract_string(o, '$.payment_method') AS payment_method,
  json_extract_string(o, '$.shipping_street') AS shipping_street,
  json_extract_string(o, '$.shipping_city') AS shipping_city,
  json_extract_string(o, '$.shipping_province') AS shipping_province,
  json_extract_string(o, '$.shipping_postal_code') AS shipping_postal_code,
  json_extract_string(o, '$.shipping_address') AS shipping_address,
  CAST(json_extract_string(o, '$.subtotal') AS DOUBLE) AS subtotal,
  CAST(json_extract_string(o, '$.discount_total') AS DOUBLE) AS discount_total,
  CAST(json_extract_string(o, '$.tax_total') AS DOUBLE) AS tax_total,
  CAST(json_extract_string(o, '$.shipping_cost') AS DOUBLE) AS shipping_cost,
  CAST(json_extract_string(o, '$.total_amount') AS DOUBLE) AS total_amount,
  CAST(json_extract_string(o, '$.items_count') AS BIGINT) AS items_count"""

ORDER_HEADERS_CTE = f"""
{VALID_ORDERS_CTE},
headers AS (SELECT response_id, run_date, order_pos, {_HEADER_FIELDS} FROM orders)"""

_DISCOUNT_PCT = (
    "round_even(CASE WHEN subtotal <> 0 THEN discount_total / subtotal END * 100 * 100, 0) / 100"
)
_AVG_ITEM_PRICE = "round_even(CASE WHEN items_count <> 0 THEN total_amount / items_count END * 100, 0) / 100"

ORDER_HEADERS = f"WITH {ORDER_HEADERS_CTE} SELECT * FROM headers"

def _order_lines(order_filter: str = "TRUE") -> str:
    """Lines of the orders of valid responses that pass ``order_filter``."""
    return f"""
WITH {VALID_ORDERS_CTE},
items AS (
  SELECT response_id, run_date, order_pos, json_extract_string(o, '$.order_id') AS order_id,
    CAST(json_extract(o, '$.items') AS JSON[]) AS arr FROM orders WHERE {order_filter}),
exploded AS (
  SELECT response_id, run_date, order_pos, order_id, CAST(pos AS INTEGER) AS item_pos, arr[pos] AS i
  FROM (SELECT *, unnest(generate_series(1, len(arr))) AS pos FROM items))
SELECT response_id, run_date, order_pos, item_pos, order_id,
  json_extract_string(i, '$.item_id') AS item_id, json_extract_string(i, '$.product_code') AS product_code,
  json_extract_string(i, '$.product_name') AS product_name, json_extract_string(i, '$.category') AS category,
  CAST(json_extract_string(i, '$.quantity') AS BIGINT) AS quantity,
  CAST(json_extract_string(i, '$.unit_price') AS DOUBLE) AS unit_price,
  CAST(json_extract_string(i, '$.discount_percentage') AS DOUBLE) AS discount_percentage,
  CAST(json_extract_string(i, '$.discount_amount') AS DOUBLE) AS discount_amount,
  CAST(json_extract_string(i, '$.subtotal') AS DOUBLE) AS subtotal,
  CAST(json_extract_string(i, '$.tax_amount') AS DOUBLE) AS tax_amount,
  CAST(json_extract_string(i, '$.total') AS DOUBLE) AS total
FROM exploded"""


ORDER_LINES = _order_lines()
PROCESS_ORDERS_LINES = _order_lines("json_extract_string(o, '$.status') = 'delivered'")

DISCOUNT_PCT = f"""
WITH {ORDER_HEADERS_CTE}
SELECT response_id, run_date, order_pos, order_id, {_DISCOUNT_PCT} AS discount_pct FROM headers"""

AVG_ITEM_PRICE = f"""
WITH {ORDER_HEADERS_CTE}
SELECT response_id, run_date, order_pos, order_id, {_AVG_ITEM_PRICE} AS avg_item_price FROM headers"""

ADDRESS_DEFAULT = f"""
WITH {ORDER_HEADERS_CTE}
SELECT response_id, run_date, order_pos, order_id, coalesce(shipping_address, 'Sin dirección') AS shipping_address
FROM headers"""

ENRICH_ORDERS = f"""
WITH {ORDER_HEADERS_CTE}
SELECT response_id, run_date, order_pos, order_id, customer_id, CAST(order_date AS DATE) AS order_date,
  order_timestamp, status, payment_method, shipping_street, shipping_city, shipping_province,
  shipping_postal_code, coalesce(shipping_address, 'Sin dirección') AS shipping_address, subtotal,
  discount_total, tax_total, shipping_cost, total_amount, items_count, {_DISCOUNT_PCT} AS discount_pct,
  {_AVG_ITEM_PRICE} AS avg_item_price
FROM headers"""

PARSE_ORDER_DATE = f"""
WITH {ORDER_HEADERS_CTE}
SELECT response_id, order_pos, order_date AS order_date_text, CAST(order_date AS DATE) AS order_date FROM headers"""

PROCESS_ORDERS = f"""
WITH {VALID_ORDERS_CTE},
headers AS (
  SELECT response_id, run_date, order_pos, {_HEADER_FIELDS},
    CAST(json_array_length(json_extract(o, '$.items')) AS BIGINT) AS kept_lines FROM orders)
SELECT response_id, run_date, order_pos, order_id, CAST(order_date AS DATE) AS order_date,
  coalesce(shipping_address, 'Sin dirección') AS shipping_address, total_amount,
  {_DISCOUNT_PCT} AS discount_pct, {_AVG_ITEM_PRICE} AS avg_item_price, kept_lines
FROM headers WHERE status = 'delivered'"""

FETCH_DAY_RESPONSES = f"""
WITH {CHECKED_RESPONSES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM checked WHERE reason IS NULL)
SELECT source, run_date, response_id, fetched_at, CAST(len(orders) AS BIGINT) AS order_count
FROM ranked WHERE rn = 1"""

QUARANTINE_INVALID_RESPONSES = f"""
WITH {CHECKED_RESPONSES_CTE}
SELECT response_id, source, run_date, fetched_at, http_status, reason FROM checked WHERE reason IS NOT NULL"""

EFFECTIVE_ORDERS_CTE = f"""
{VALID_ORDERS_CTE},
effective AS (
  SELECT response_id FROM (
    SELECT response_id,
      row_number() OVER (PARTITION BY source, run_date ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM valid) WHERE rn = 1),
kept AS (
  SELECT * FROM orders WHERE response_id IN (SELECT response_id FROM effective)
    AND json_extract_string(o, '$.status') = 'delivered')"""

UNION_DAILY_BATCHES = f"""
WITH {EFFECTIVE_ORDERS_CTE}
SELECT run_date, order_id, status, total_amount FROM staged_orders
UNION ALL
SELECT run_date, json_extract_string(o, '$.order_id'), json_extract_string(o, '$.status'),
  CAST(json_extract_string(o, '$.total_amount') AS DOUBLE)
FROM kept"""

DAILY_INGEST = f"""
WITH {EFFECTIVE_ORDERS_CTE},
h AS (SELECT run_date, count(*) AS orders FROM kept GROUP BY run_date),
n AS (SELECT run_date, sum(json_array_length(json_extract(o, '$.items'))) AS items FROM kept GROUP BY run_date)
SELECT d.run_date, CAST(coalesce(h.orders, 0) AS BIGINT) AS orders, CAST(coalesce(n.items, 0) AS BIGINT) AS items
FROM (SELECT DISTINCT run_date FROM order_batches) d LEFT JOIN h USING (run_date) LEFT JOIN n USING (run_date)"""

STREAMING_SALES_DAILY = f"""
WITH {EFFECTIVE_ORDERS_CTE},
items AS (
  SELECT CAST(json_extract_string(o, '$.order_date') AS DATE) AS order_date,
    json_extract_string(o, '$.order_id') AS order_id, unnest(CAST(json_extract(o, '$.items') AS JSON[])) AS i
  FROM kept)
SELECT order_date, count(DISTINCT order_id) AS order_count,
  CAST(sum(CAST(json_extract_string(i, '$.quantity') AS BIGINT)) AS BIGINT) AS units_sold,
  CAST(sum(CAST(round(CAST(json_extract_string(i, '$.total') AS DOUBLE) * 100, 0) AS BIGINT)) AS DOUBLE) / 100
    AS revenue
FROM items GROUP BY order_date"""

INGEST_ALL_STATUSES = DAILY_INGEST.replace(
    "\n    AND json_extract_string(o, '$.status') = 'delivered')", ")"
)

PAYLOAD_PARSE = f"""
WITH {VALID_ORDERS_CTE}
SELECT response_id, source, run_date, fetched_at, order_pos, json_extract_string(o, '$.order_id') AS order_id,
  json_extract_string(o, '$.status') AS status,
  CAST(json_array_length(json_extract(o, '$.items')) AS BIGINT) AS item_count
FROM orders"""

SALES_DAILY_BY_SOURCE = f"""
WITH {EFFECTIVE_ORDERS_CTE},
eff AS (
  SELECT source, run_date, json_extract_string(o, '$.status') = 'delivered' AS delivered,
    CAST(json_extract_string(o, '$.total_amount') AS DOUBLE) AS total_amount,
    CAST(json_extract(o, '$.items') AS JSON[]) AS arr
  FROM orders WHERE response_id IN (SELECT response_id FROM effective)),
days AS (
  SELECT source, run_date, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders,
    sum(len(arr)) FILTER (WHERE delivered) AS delivered_lines,
    sum({_cents('total_amount')}) FILTER (WHERE delivered) AS order_cents
  FROM eff GROUP BY source, run_date),
lines AS (
  SELECT source, run_date, sum(CAST(json_extract_string(i, '$.quantity') AS BIGINT)) AS units,
    sum({_cents("CAST(json_extract_string(i, '$.total') AS DOUBLE)")}) AS line_cents
  FROM (SELECT source, run_date, unnest(arr) AS i FROM eff WHERE delivered) GROUP BY source, run_date)
SELECT d.source, d.run_date, CAST(d.orders AS BIGINT) AS orders, CAST(d.delivered_orders AS BIGINT) AS delivered_orders,
  CAST(coalesce(d.delivered_lines, 0) AS BIGINT) AS delivered_lines, CAST(l.units AS BIGINT) AS units_sold,
  CAST(l.line_cents AS DOUBLE) / 100 AS revenue, CAST(d.order_cents AS DOUBLE) / 100 AS order_total
FROM days d LEFT JOIN lines l USING (source, run_date)"""

EFFECTIVE_RESPONSE_CHANGES = f"""
WITH {VALID_ORDERS_CTE},
ranked AS (
  SELECT response_id, source, run_date,
    row_number() OVER (PARTITION BY source, run_date ORDER BY fetched_at DESC, response_id DESC) AS rk
  FROM valid),
pairs AS (
  SELECT source, run_date, max(response_id) FILTER (WHERE rk = 1) AS effective_response_id,
    max(response_id) FILTER (WHERE rk = 2) AS previous_response_id
  FROM ranked GROUP BY source, run_date HAVING count(*) >= 2),
firsts AS (
  SELECT DISTINCT ON (r.source, r.run_date, r.rk, json_extract_string(o.o, '$.order_id'))
    r.source, r.run_date, r.rk, json_extract_string(o.o, '$.order_id') AS order_id,
    json_extract_string(o.o, '$.status') AS status, true AS present
  FROM orders o JOIN ranked r USING (response_id) WHERE r.rk <= 2
  ORDER BY r.source, r.run_date, r.rk, json_extract_string(o.o, '$.order_id'), o.order_pos),
per_order AS (
  SELECT coalesce(n.source, p.source) AS source, coalesce(n.run_date, p.run_date) AS run_date,
    n.present AS in_new, p.present AS in_old, n.status AS new_status, p.status AS old_status
  FROM (SELECT * FROM firsts WHERE rk = 1) n
  FULL OUTER JOIN (SELECT * FROM firsts WHERE rk = 2) p
    ON n.source = p.source AND n.run_date = p.run_date AND n.order_id IS NOT DISTINCT FROM p.order_id),
counts AS (
  SELECT source, run_date, count(in_old) AS previous_orders, count(in_new) AS effective_orders,
    count(*) FILTER (WHERE in_new AND in_old IS NULL) AS orders_added,
    count(*) FILTER (WHERE in_old AND in_new IS NULL) AS orders_dropped,
    count(*) FILTER (WHERE in_new AND in_old AND new_status IS DISTINCT FROM old_status) AS status_changes
  FROM per_order GROUP BY source, run_date)
SELECT p.source, p.run_date, p.previous_response_id, p.effective_response_id,
  CAST(coalesce(c.previous_orders, 0) AS BIGINT) AS previous_orders,
  CAST(coalesce(c.effective_orders, 0) AS BIGINT) AS effective_orders,
  CAST(coalesce(c.orders_added, 0) AS BIGINT) AS orders_added,
  CAST(coalesce(c.orders_dropped, 0) AS BIGINT) AS orders_dropped,
  CAST(coalesce(c.status_changes, 0) AS BIGINT) AS status_changes
FROM pairs p LEFT JOIN counts c USING (source, run_date)"""

CATCHUP_MISSING_DAYS = f"""
WITH {EFFECTIVE_ORDERS_CTE},
todo AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '2025-10-01', (SELECT max(logical_date) FROM run_history), INTERVAL 1 DAY) t(d)
  WHERE NOT EXISTS (SELECT 1 FROM run_history r WHERE r.logical_date = CAST(t.d AS DATE) AND r.state = 'success')),
h AS (SELECT run_date, count(*) AS orders FROM kept GROUP BY run_date),
n AS (SELECT run_date, sum(json_array_length(json_extract(o, '$.items'))) AS items FROM kept GROUP BY run_date)
SELECT todo.run_date, CAST(coalesce(h.orders, 0) AS BIGINT) AS orders, CAST(coalesce(n.items, 0) AS BIGINT) AS items
FROM todo LEFT JOIN h USING (run_date) LEFT JOIN n USING (run_date)"""

# Every named job with a reference query, by job name.
_CURRENT_CTE = """
runs AS (
  SELECT order_id, coalesce(h.run, l.run) AS run_date
  FROM (SELECT order_id, max(run_date) AS run FROM staged_orders WHERE order_id IS NOT NULL GROUP BY order_id) h
  FULL JOIN (SELECT order_id, max(run_date) AS run FROM staged_items WHERE order_id IS NOT NULL GROUP BY order_id) l USING (order_id)),
headers AS (SELECT DISTINCT o.* FROM staged_orders o SEMI JOIN runs USING (order_id, run_date)),
lines AS (SELECT DISTINCT i.* FROM staged_items i SEMI JOIN runs USING (order_id, run_date))"""

RECONCILE_ORDERS = f"""
WITH {_CURRENT_CTE},
compared AS (
  SELECT h.order_id, h.run_date, true AS has_header,
    items_count - (SELECT count(*) FROM lines l WHERE l.order_id = h.order_id) AS items_diff,
    {_cents('subtotal')} - (SELECT coalesce(sum({_cents('l.subtotal')}), 0) FROM lines l WHERE l.order_id = h.order_id) AS subtotal_diff,
    {_cents('discount_total')} - (SELECT coalesce(sum({_cents('l.discount_amount')}), 0) FROM lines l WHERE l.order_id = h.order_id) AS discount_diff,
    {_cents('tax_total')} - (SELECT coalesce(sum({_cents('l.tax_amount')}), 0) FROM lines l WHERE l.order_id = h.order_id) AS tax_diff,
    {_cents('total_amount')} - coalesce({_cents('shipping_cost')}, 0)
      - (SELECT coalesce(sum({_cents('l.total')}), 0) FROM lines l WHERE l.order_id = h.order_id) AS total_diff
  FROM headers h)
SELECT order_id, run_date, has_header, CAST(items_diff AS BIGINT) AS items_diff, CAST(subtotal_diff AS DOUBLE) / 100 AS subtotal_diff,
  CAST(discount_diff AS DOUBLE) / 100 AS discount_diff, CAST(tax_diff AS DOUBLE) / 100 AS tax_diff, CAST(total_diff AS DOUBLE) / 100 AS total_diff
FROM compared
WHERE (items_diff = 0 AND subtotal_diff = 0 AND discount_diff = 0 AND tax_diff = 0 AND total_diff = 0) IS NOT TRUE
UNION ALL
SELECT DISTINCT order_id, run_date, false, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM lines ANTI JOIN headers USING (order_id)"""

PRODUCT_HISTORY = f"""
WITH described AS (
  SELECT product_code, run_date, product_name, category,
    row_number() OVER (PARTITION BY product_code, run_date ORDER BY count(*) DESC, product_name NULLS LAST, category NULLS LAST) AS place
  FROM staged_items WHERE product_code IS NOT NULL GROUP BY product_code, run_date, product_name, category),
days AS (
  SELECT *, row_number() OVER w = 1 OR product_name IS DISTINCT FROM lag(product_name) OVER w
    OR category IS DISTINCT FROM lag(category) OVER w AS begins
  FROM described WHERE place = 1 WINDOW w AS (PARTITION BY product_code ORDER BY run_date)),
versions AS (
  SELECT product_code, product_name, category, run_date AS valid_from,
    row_number() OVER w AS version, lead(run_date) OVER w AS valid_to
  FROM days WHERE begins WINDOW w AS (PARTITION BY product_code ORDER BY run_date))
SELECT v.product_code, CAST(version AS INTEGER) AS version, v.product_name, v.category, valid_from, valid_to, count(*) AS line_count,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum({_cents('total')}), 0) AS DOUBLE) / 100 AS revenue
FROM versions v JOIN staged_items i ON i.product_code = v.product_code AND run_date >= valid_from AND (valid_to IS NULL OR run_date < valid_to)
GROUP BY ALL"""

SALES_RESTATEMENTS = f"""
WITH {VALID_ORDERS_CTE},
items AS (
  SELECT response_id, CAST(json_extract_string(o, '$.order_date') AS DATE) AS order_date, unnest(CAST(json_extract(o, '$.items') AS JSON[])) AS i
  FROM orders WHERE json_extract_string(o, '$.status') = 'delivered'),
sales AS (
  SELECT response_id, order_date, sum(CAST(json_extract_string(i, '$.quantity') AS BIGINT)) AS units,
    sum({_cents("CAST(json_extract_string(i, '$.total') AS DOUBLE)")}) AS cents
  FROM items GROUP BY ALL),
days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS known_on FROM valid),
known AS (
  SELECT known_on, response_id FROM days JOIN valid ON CAST(fetched_at AS DATE) <= known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, source, run_date ORDER BY fetched_at DESC, response_id DESC) = 1),
figures AS (
  SELECT known_on, order_date, coalesce(sum(units), 0) AS units, coalesce(sum(cents), 0) AS cents
  FROM known JOIN sales USING (response_id) GROUP BY ALL),
filled AS (
  SELECT d.known_on, o.order_date, coalesce(f.units, 0) AS units, coalesce(f.cents, 0) AS cents
  FROM days d CROSS JOIN (SELECT DISTINCT order_date FROM sales) o
  LEFT JOIN figures f ON f.known_on = d.known_on AND f.order_date IS NOT DISTINCT FROM o.order_date),
changes AS (
  SELECT *, units - coalesce(lag(units) OVER w, 0) AS more_units, cents - coalesce(lag(cents) OVER w, 0) AS more_cents
  FROM filled WINDOW w AS (PARTITION BY order_date ORDER BY known_on))
SELECT order_date, known_on, CAST(units AS BIGINT) AS units_sold, CAST(cents AS DOUBLE) / 100 AS revenue,
  CAST(more_cents AS DOUBLE) / 100 AS revenue_change
FROM changes WHERE more_units <> 0 OR more_cents <> 0"""


REFERENCE_SQL = {
    "reconcile_orders": RECONCILE_ORDERS,
    "product_history": PRODUCT_HISTORY,
    "sales_restatements": SALES_RESTATEMENTS,
    "process_orders_lines": PROCESS_ORDERS_LINES,
    "catchup_missing_days": CATCHUP_MISSING_DAYS,
    "payload_parse": PAYLOAD_PARSE,
    "sales_daily_by_source": SALES_DAILY_BY_SOURCE,
    "effective_response_changes": EFFECTIVE_RESPONSE_CHANGES,
    "bronze_orders": BRONZE_ORDERS,
    "bronze_items": BRONZE_ITEMS,
    "silver_orders": SILVER_ORDERS,
    "silver_items": SILVER_ITEMS,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "order_kpis": ORDER_KPIS,
    "delivered_orders": DELIVERED_ORDERS,
    "delivered_items": DELIVERED_ITEMS,
    "daily_order_cap": DAILY_ORDER_CAP,
    "date_fields": DATE_FIELDS,
    "weekday_number": WEEKDAY_NUMBER,
    "iso_week": ISO_WEEK,
    "round_half_even": ROUND_HALF_EVEN,
    "round_half_away": ROUND_HALF_AWAY,
    "surrogate_key": SURROGATE_KEY,
    "parse_order_timestamp": PARSE_ORDER_TIMESTAMP,
    "date_key_lookup": DATE_KEY_LOOKUP,
    "lines_join_orders": LINES_JOIN_ORDERS,
    "orphan_lines": ORPHAN_LINES,
    "staged_duplicate_orders": STAGED_DUPLICATE_ORDERS,
    "late_orders_daily": LATE_ORDERS_DAILY,
    "load_counts": LOAD_COUNTS,
    "parquet_direct_sql": PARQUET_DIRECT_SQL,
    "table_full_refresh": TABLE_FULL_REFRESH,
    "check_unique": CHECK_UNIQUE,
    "check_not_null": CHECK_NOT_NULL,
    "quality_report": QUALITY_REPORT,
    "dimension_key_conflicts": DIMENSION_KEY_CONFLICTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "discount_pct": DISCOUNT_PCT,
    "avg_item_price": AVG_ITEM_PRICE,
    "address_default": ADDRESS_DEFAULT,
    "enrich_orders": ENRICH_ORDERS,
    "parse_order_date": PARSE_ORDER_DATE,
    "process_orders": PROCESS_ORDERS,
    "fetch_day_responses": FETCH_DAY_RESPONSES,
    "quarantine_invalid_responses": QUARANTINE_INVALID_RESPONSES,
    "union_daily_batches": UNION_DAILY_BATCHES,
    "daily_ingest": DAILY_INGEST,
    "ingest_all_statuses": INGEST_ALL_STATUSES,
    "incremental_ingest": DAILY_INGEST,
    "streaming_sales_daily": STREAMING_SALES_DAILY,
}

# Jobs whose output also carries the run's load time, which the SQL leaves out.
STAMPED_OUTPUTS = {
    "silver_orders", "silver_items", "dim_customer", "dim_product", "dim_location", "fact_sales",
    "sales_daily", "daily_sorted", "table_preview", "sales_monthly", "monthly_sorted",
}
