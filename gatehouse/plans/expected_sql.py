"""Reference SQL for the jobs, in DuckDB's dialect, over the source tables.

Each constant states what one job returns, with the source tables
registered as views under their own names (shop_customers, shop_products,
order_headers, order_lines, check_rules). The tests run both and compare.
"""

# Distinct rows of each source and the two enriched tables, shared by the queries below.
_MODELS = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT DISTINCT * FROM shop_customers),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM shop_products),
oe AS (
  SELECT o.order_id, o.customer_id, o.store_id, o.order_date, o.status,
         c.country AS customer_country, c.segment AS customer_segment,
         c.signup_date AS customer_signup_date
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id
),
ie AS (
  SELECT l.order_id, l.product_id, l.quantity,
         CAST(l.unit_price AS DECIMAL(18,2)) AS unit_price,
         CAST(CAST(l.quantity AS DECIMAL(10,0)) * CAST(l.unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2)) AS total_price,
         p.name AS product_name, p.category AS product_category
  FROM l LEFT JOIN p ON l.product_id = p.product_id
),
summary AS (
  SELECT oe.order_id, oe.order_date, oe.status, oe.customer_country, oe.customer_segment,
         CAST(COUNT(ie.product_id) AS BIGINT) AS nb_products,
         CAST(COALESCE(SUM(ie.total_price), 0) AS DECIMAL(38,2)) AS total_amount
  FROM oe LEFT JOIN ie ON oe.order_id = ie.order_id
  GROUP BY ALL
),
categories AS (
  SELECT product_category, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS nb_orders,
         CAST(SUM(total_price) AS DECIMAL(38,2)) AS total_revenue
  FROM ie GROUP BY product_category
),
dated AS (SELECT * FROM summary WHERE order_date IS NOT NULL)
"""

DISTINCT_ORDER_LINES = "SELECT DISTINCT * FROM order_lines"

ALL_ORDER_LINES = "SELECT * FROM order_lines"

CUSTOMER_SNAPSHOT = "SELECT customer_id, country, signup_date, segment FROM shop_customers"

LINE_TOTALS = """
SELECT item_id, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2)) AS DECIMAL(29,2)) AS total_price
FROM (SELECT DISTINCT * FROM order_lines)
"""

ORDERS_ENRICHED = _MODELS + "SELECT * FROM oe"

ORDER_ITEMS_ENRICHED = _MODELS + "SELECT * FROM ie"

ORDERS_WITH_ITEMS = _MODELS + """
SELECT oe.order_id, oe.order_date, oe.status, oe.customer_country, oe.customer_segment,
       ie.product_id, ie.total_price
FROM oe LEFT JOIN ie ON oe.order_id = ie.order_id
"""

ORDER_SUMMARY = _MODELS + "SELECT * FROM summary"

DATED_ORDER_SUMMARY = _MODELS + "SELECT * FROM dated"

REVENUE_BY_CATEGORY = _MODELS + "SELECT * FROM categories"

CATEGORY_RANKING = _MODELS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_category ASC NULLS LAST) AS INTEGER) AS position,
       product_category, nb_orders, total_revenue
FROM categories ORDER BY position
"""

PRODUCTS_AS_TEXT = """
SELECT CAST(product_id AS VARCHAR) AS product_id, name, category, CAST(cost AS VARCHAR) AS cost
FROM shop_products
"""

KPI_SUMMARY = _MODELS + """
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS nb_orders,
       SUM(CAST(total_amount AS DOUBLE)) / COUNT(*) AS avg_basket,
       SUM(CAST(nb_products AS DOUBLE)) / COUNT(*) AS avg_lines,
       CAST(COUNT(customer_country) AS BIGINT) AS nb_orders_with_country
FROM dated HAVING COUNT(*) > 0
"""

DAILY_REVENUE = _MODELS + """
SELECT order_date, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(order_id) AS BIGINT) AS nb
FROM dated GROUP BY order_date ORDER BY order_date
"""

STATUS_DISTRIBUTION = _MODELS + """
, counts AS (SELECT status, CAST(COUNT(*) AS BIGINT) AS count FROM dated WHERE status IS NOT NULL GROUP BY status)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, status ASC) AS INTEGER) AS position, status, count,
       count / SUM(count) OVER () AS share
FROM counts ORDER BY position
"""

REVENUE_BY_COUNTRY = _MODELS + """
, g AS (
  SELECT customer_country, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(order_id) AS BIGINT) AS nb_orders
  FROM dated WHERE customer_country IS NOT NULL GROUP BY customer_country
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_country ASC) AS INTEGER) AS position,
       customer_country, revenue, nb_orders
FROM g ORDER BY position
"""

REVENUE_BY_SEGMENT = _MODELS + """
SELECT customer_segment, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(order_id) AS BIGINT) AS nb_orders
FROM dated WHERE customer_segment IS NOT NULL GROUP BY customer_segment
"""

REVENUE_BY_SEGMENT_LONG = _MODELS + """
, g AS (
  SELECT customer_segment, CAST(SUM(total_amount) AS DOUBLE) AS revenue, CAST(COUNT(order_id) AS DOUBLE) AS nb_orders
  FROM dated WHERE customer_segment IS NOT NULL GROUP BY customer_segment
)
SELECT customer_segment, 'revenue' AS metric, revenue AS value FROM g
UNION ALL
SELECT customer_segment, 'nb_orders' AS metric, nb_orders AS value FROM g
"""

DIMENSION_VALUES = _MODELS + """
, v AS (
  SELECT DISTINCT 'customer_country' AS dimension, customer_country AS value FROM summary WHERE customer_country IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'customer_segment', customer_segment FROM summary WHERE customer_segment IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'status', status FROM summary WHERE status IS NOT NULL
)
SELECT dimension, value, CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v ORDER BY dimension, position
"""

DATE_BOUNDS = _MODELS + "SELECT MIN(order_date) AS min_date, MAX(order_date) AS max_date FROM summary"

ORDER_DETAIL = _MODELS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date DESC NULLS LAST, order_id ASC NULLS LAST, status ASC NULLS LAST,
                                customer_country ASC NULLS LAST, customer_segment ASC NULLS LAST) AS BIGINT) AS position,
       order_id, order_date, status, customer_country, customer_segment, nb_products, total_amount
FROM dated ORDER BY position
"""

ORDER_ROW_COUNT_CHECK = """
SELECT CAST(COUNT(*) AS DOUBLE) AS value, CASE WHEN COUNT(*) > 0 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM order_headers
"""

LINE_ROW_COUNT_RANGE_CHECK = """
SELECT CAST(COUNT(*) AS DOUBLE) AS value, CASE WHEN COUNT(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM order_lines
"""

MISSING_PRODUCT_CHECK = """
SELECT CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS DOUBLE) AS value,
       CASE WHEN COUNT(*) FILTER (WHERE product_id IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM order_lines
"""

DUPLICATE_ORDER_ID_CHECK = """
SELECT CAST(COUNT(*) AS DOUBLE) AS value, CASE WHEN COUNT(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM (SELECT order_id FROM order_headers GROUP BY order_id HAVING COUNT(*) > 1)
"""

INVALID_STATUS_CHECK = """
SELECT CAST(n AS DOUBLE) AS value, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM (SELECT COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'cancelled')) AS n
      FROM order_headers)
"""

MIN_UNIT_PRICE_CHECK = """
SELECT m AS value,
       CASE WHEN m IS NULL THEN 'WARN' WHEN m < 0 THEN 'WARN' ELSE 'PASS' END AS outcome
FROM (SELECT MIN(unit_price) FILTER (WHERE isfinite(unit_price)) AS m FROM order_lines)
"""

REPEATED_ORDER_IDS = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS n_records FROM order_headers
WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
"""

ORDERS_WITHOUT_CUSTOMER = "SELECT * FROM order_headers WHERE customer_id IS NULL"

UNACCEPTED_STATUSES = """
SELECT status AS value, CAST(COUNT(*) AS BIGINT) AS n_records FROM order_headers
WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'cancelled') GROUP BY status
"""

INVALID_STATUS_SAMPLE = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT status AS value FROM order_headers
      WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'cancelled'))
ORDER BY position LIMIT 5
"""

MART_RECONCILIATION = _MODELS + """
, r AS (
  SELECT (SELECT COALESCE(SUM(total_amount), 0) FROM summary) AS a,
         (SELECT COALESCE(SUM(total_revenue), 0) FROM categories) AS b,
         (SELECT COALESCE(SUM(total_price), 0) FROM ie
           WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS u
)
SELECT CAST(a AS DECIMAL(38,2)) AS orders_mart_revenue, CAST(b AS DECIMAL(38,2)) AS category_mart_revenue,
       CAST(b - a AS DECIMAL(38,2)) AS difference, CAST(u AS DECIMAL(38,2)) AS unmatched_line_revenue
FROM r
"""

ORPHAN_KEYS = """
WITH o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
pc AS (SELECT DISTINCT customer_id AS k FROM shop_customers WHERE customer_id IS NOT NULL),
po AS (SELECT DISTINCT order_id AS k FROM order_headers WHERE order_id IS NOT NULL),
pp AS (SELECT DISTINCT product_id AS k FROM shop_products WHERE product_id IS NOT NULL)
SELECT 'orders.customer_id' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT k FROM pc)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT CASE WHEN customer_id NOT IN (SELECT k FROM pc) THEN customer_id END) AS BIGINT) AS orphan_values
FROM o
UNION ALL
SELECT 'lines.order_id', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT k FROM po)) AS BIGINT),
       CAST(COUNT(DISTINCT CASE WHEN order_id NOT IN (SELECT k FROM po) THEN order_id END) AS BIGINT)
FROM l
UNION ALL
SELECT 'lines.product_id', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT k FROM pp)) AS BIGINT),
       CAST(COUNT(DISTINCT CASE WHEN product_id NOT IN (SELECT k FROM pp) THEN product_id END) AS BIGINT)
FROM l
"""

EMPTY_ORDERS = """
SELECT DISTINCT order_id FROM order_headers
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
"""

CONFLICTING_ORDER_ROWS = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS n_versions, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at,
       CAST(COUNT(DISTINCT status) + MAX(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_statuses
FROM (SELECT DISTINCT * FROM order_headers) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING COUNT(*) >= 2
"""

LATE_ARRIVALS = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', order_date, CAST(loaded_at AS DATE)) > 7) AS BIGINT) AS n_late,
       CAST(MAX(date_diff('day', order_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay
FROM (SELECT DISTINCT * FROM order_headers) WHERE order_date IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS = """
WITH g AS (
  SELECT product_id,
         CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(COUNT(*) AS BIGINT) AS n_lines
  FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS position, product_id, revenue, n_lines
FROM g ORDER BY position LIMIT 10
"""

MONTHLY_ORDER_TOTALS = _MODELS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM summary GROUP BY 1
"""

LATEST_ORDERS = """
SELECT order_id, customer_id, store_id, order_date, status, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, status ASC NULLS FIRST,
         store_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST) AS rn
  FROM order_headers WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

LATEST_LINES = """
SELECT item_id, order_id, product_id, quantity, unit_price, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY loaded_at DESC, quantity ASC NULLS FIRST,
         unit_price ASC NULLS FIRST, order_id ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
  FROM order_lines WHERE item_id IS NOT NULL
) WHERE rn = 1
"""

LANDING_REVENUE = """
SELECT CAST(loaded_at AS DATE) AS landing_day, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
"""

INGEST_COUNTS = """
SELECT 'customers' AS table_name, CAST((SELECT COUNT(*) FROM shop_customers) AS BIGINT) AS rows_read,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS rows_loaded
UNION ALL
SELECT 'products', (SELECT COUNT(*) FROM shop_products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products))
UNION ALL
SELECT 'orders', (SELECT COUNT(*) FROM order_headers), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers))
UNION ALL
SELECT 'order_items', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines))
"""

LINE_LOAD_COUNT = """
SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_loaded FROM (SELECT DISTINCT * FROM order_lines)
"""

CONFLICTING_LINE_ROWS = """
SELECT item_id, CAST(COUNT(*) AS BIGINT) AS n_versions, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at,
       CAST(COUNT(DISTINCT quantity) + MAX(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_quantities
FROM (SELECT DISTINCT * FROM order_lines) WHERE item_id IS NOT NULL
GROUP BY item_id HAVING COUNT(*) >= 2
"""

CATEGORY_REVENUE_BY_MONTH = _MODELS + """
, months AS (SELECT order_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS order_month FROM order_headers GROUP BY 1)
SELECT order_month, ie.product_category,
       CAST(COUNT(DISTINCT months.order_id) AS BIGINT) AS nb_orders, CAST(SUM(ie.total_price) AS DECIMAL(38,2)) AS revenue
FROM months JOIN ie ON months.order_id = ie.order_id
GROUP BY 1, 2
"""

TYPED_LINES = """
SELECT item_id, order_id, product_id, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price, loaded_at
FROM (SELECT DISTINCT * FROM order_lines)
"""

RENAMED_CUSTOMERS = """
SELECT customer_id AS id, country AS region, signup_date AS created_at, segment AS tier FROM shop_customers
"""

QUARANTINED_LINES = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (
  SELECT check_no, kind, column_name, fail_below, name FROM check_rules
  WHERE suite = 'staging' AND table_name = 'stg_order_items'
    AND (kind = 'missing_count' OR (kind = 'min' AND fail_below IS NOT NULL))
)
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.loaded_at,
       list(r.name ORDER BY r.check_no) AS reasons
FROM l JOIN r ON (
  (r.kind = 'missing_count' AND CASE r.column_name
      WHEN 'item_id' THEN l.item_id IS NULL WHEN 'order_id' THEN l.order_id IS NULL
      WHEN 'product_id' THEN l.product_id IS NULL WHEN 'quantity' THEN l.quantity IS NULL
      WHEN 'unit_price' THEN l.unit_price IS NULL WHEN 'loaded_at' THEN l.loaded_at IS NULL ELSE false END)
  OR (r.kind = 'min' AND CASE r.column_name
      WHEN 'item_id' THEN l.item_id < r.fail_below WHEN 'order_id' THEN l.order_id < r.fail_below
      WHEN 'product_id' THEN l.product_id < r.fail_below WHEN 'quantity' THEN l.quantity < r.fail_below
      WHEN 'unit_price' THEN l.unit_price < r.fail_below ELSE false END)
)
GROUP BY ALL
"""
