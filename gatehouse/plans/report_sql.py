"""Reference SQL for the report jobs, in DuckDB's dialect, over the source tables."""

from gatehouse.plans.expected_sql import ORDER_SUMMARY

ORDER_VERSIONS = """
WITH landed AS (
  SELECT order_id, customer_id, store_id, order_date, status, loaded_at FROM order_headers WHERE order_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, loaded_at ORDER BY status NULLS FIRST, store_id NULLS FIRST,
                             customer_id NULLS FIRST, order_date NULLS FIRST) = 1
), marked AS (
  SELECT *, LAG(loaded_at) OVER w IS NULL OR LAG(customer_id) OVER w IS DISTINCT FROM customer_id
         OR LAG(store_id) OVER w IS DISTINCT FROM store_id OR LAG(order_date) OVER w IS DISTINCT FROM order_date
         OR LAG(status) OVER w IS DISTINCT FROM status AS starts
  FROM landed WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT order_id, customer_id, store_id, order_date, status, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to
FROM marked WHERE starts
"""

RESTATED_REVENUE = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m FROM order_headers WHERE order_date IS NOT NULL),
states AS (
  SELECT m, 'close' AS state, CAST(m + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS until FROM months
  UNION ALL SELECT m, 'now', CAST('9999-01-01' AS TIMESTAMP) FROM months
),
o AS (
  SELECT m, state, order_id, order_date FROM states JOIN order_headers ON loaded_at < until WHERE order_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m, state, order_id ORDER BY loaded_at DESC, status NULLS FIRST, store_id NULLS FIRST,
                             customer_id NULLS FIRST, order_date NULLS FIRST) = 1
),
held AS (SELECT m, state, order_id FROM o WHERE date_trunc('month', order_date) = m),
l AS (
  SELECT m, state, order_id, CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2)) AS total
  FROM states JOIN order_lines ON loaded_at < until WHERE item_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m, state, item_id ORDER BY loaded_at DESC, quantity NULLS FIRST, unit_price NULLS FIRST,
                             order_id NULLS FIRST, product_id NULLS FIRST) = 1
),
revenue AS (SELECT held.m, held.state, SUM(total) AS total FROM held JOIN l USING (m, state, order_id) GROUP BY ALL),
counts AS (SELECT m, COUNT(*) FILTER (state = 'close') AS n_close, COUNT(*) FILTER (state = 'now') AS n_now FROM held GROUP BY m),
figures AS (
  SELECT m, n_close, n_now,
         COALESCE((SELECT total FROM revenue r WHERE r.m = counts.m AND state = 'close'), 0) AS r_close,
         COALESCE((SELECT total FROM revenue r WHERE r.m = counts.m AND state = 'now'), 0) AS r_now
  FROM counts WHERE n_now > 0
)
SELECT m AS order_month, n_close AS orders_at_close, CAST(r_close AS DECIMAL(38,2)) AS revenue_at_close,
       n_now AS orders_now, CAST(r_now AS DECIMAL(38,2)) AS revenue_now, CAST(r_now - r_close AS DECIMAL(38,2)) AS adjustment
FROM figures
"""

FRESHNESS = """
SELECT source, newest AS newest_loaded_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-10-22') - epoch_us(newest)) / 1000000.0) AS BIGINT) AS lag_seconds,
       COALESCE(TIMESTAMP '2026-10-22' - newest > INTERVAL 24 HOUR, true) AS is_stale
FROM (SELECT 'order_headers' AS source, MAX(loaded_at) AS newest FROM order_headers
      UNION ALL SELECT 'order_lines', MAX(loaded_at) FROM order_lines)
"""

_PROFILED = {
    "shop_customers": {"customer_id": "", "country": "", "signup_date": "", "segment": ""},
    "shop_products": {"product_id": "", "name": "", "category": "", "cost": ""},
    "order_headers": {"order_id": "", "customer_id": "", "store_id": "", "order_date": "", "status": "", "loaded_at": "time"},
    "order_lines": {"item_id": "", "order_id": "", "product_id": "", "quantity": "", "unit_price": "money", "loaded_at": "time"},
}


def _profile(table: str, column: str, kind: str) -> str:
    value = f"CAST({column} AS DECIMAL(18,2))" if kind == "money" else column
    text = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if kind == "time" else "CAST({} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS n_rows,
       CAST(COALESCE(SUM(n) FILTER (v IS NULL), 0) AS BIGINT) AS n_nulls, COUNT(v) AS n_distinct,
       {text.format("MIN(v)")} AS min_value, {text.format("MAX(v)")} AS max_value,
       {text.format("FIRST(v ORDER BY n DESC, v) FILTER (v IS NOT NULL)")} AS top_value,
       CAST(COALESCE(MAX(n) FILTER (v IS NOT NULL), 0) AS BIGINT) AS top_count
FROM (SELECT {value} AS v, COUNT(*) AS n FROM {table} GROUP BY 1)"""


SOURCE_PROFILE = " UNION ALL ".join(_profile(t, c, kind) for t, columns in _PROFILED.items() for c, kind in columns.items())

RETENTION = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, COUNT(*) AS n_customers,
       cohort_size, COUNT(*) / cohort_size AS retention
FROM m JOIN c USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, CAST(n_orders AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (na.n * nb.n) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

DELIVERY_QUALITY = """
WITH values_ AS (
  UNPIVOT (SELECT 'stg_orders' AS t, ROW_NUMBER() OVER () AS r, CAST(loaded_at AS DATE) AS landing_day, CAST(loaded_at AS VARCHAR) AS loaded_at,
                  CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id, CAST(store_id AS VARCHAR) AS store_id,
                  CAST(order_date AS VARCHAR) AS order_date, status FROM (SELECT DISTINCT * FROM order_headers))
  ON COLUMNS(* EXCLUDE (t, r, landing_day)) INTO NAME c VALUE v
  UNION ALL BY NAME
  UNPIVOT (SELECT 'stg_order_items' AS t, ROW_NUMBER() OVER () AS r, CAST(loaded_at AS DATE) AS landing_day, CAST(loaded_at AS VARCHAR) AS loaded_at,
                  CAST(item_id AS VARCHAR) AS item_id, CAST(order_id AS VARCHAR) AS order_id, CAST(product_id AS VARCHAR) AS product_id,
                  CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price FROM (SELECT DISTINCT * FROM order_lines))
  ON COLUMNS(* EXCLUDE (t, r, landing_day)) INTO NAME c VALUE v
),
days AS (
  SELECT 'stg_orders' AS t, CAST(loaded_at AS DATE) AS landing_day, COUNT(*) AS n_rows FROM (SELECT DISTINCT * FROM order_headers) GROUP BY 2
  UNION ALL SELECT 'stg_order_items', CAST(loaded_at AS DATE), COUNT(*) FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 2
),
rules AS (SELECT * FROM check_rules WHERE suite = 'staging' AND kind IN ('missing_count', 'invalid_count', 'min')),
held AS (
  SELECT rule_id, landing_day, COUNT(*) AS n_values,
         COUNT(*) FILTER ((kind = 'invalid_count' AND NOT list_contains(allowed_values, v))
           OR (kind = 'min' AND (TRY_CAST(v AS DOUBLE) < fail_below OR TRY_CAST(v AS DOUBLE) < warn_below))) AS n_bad
  FROM values_ JOIN rules ON t = table_name AND c = column_name GROUP BY ALL
)
SELECT landing_day, rule_id, table_name, name, n_rows,
       CASE WHEN column_name IS NULL THEN 0 WHEN kind = 'missing_count' THEN n_rows - COALESCE(n_values, 0) ELSE COALESCE(n_bad, 0) END AS n_flagged
FROM days JOIN rules ON t = table_name LEFT JOIN held USING (rule_id, landing_day)
"""

DASHBOARD_ROLLUP = f"""
WITH mart AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM ({ORDER_SUMMARY}) WHERE order_date IS NOT NULL)
SELECT order_month, customer_country, customer_segment, status, COUNT(DISTINCT order_id) AS nb_orders,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_revenue, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_basket, SUM(nb_products) / COUNT(*) AS avg_lines
FROM mart GROUP BY CUBE (order_month, customer_country, customer_segment, status)
HAVING (GROUPING(customer_country) = 1 OR customer_country IS NOT NULL) AND (GROUPING(customer_segment) = 1 OR customer_segment IS NOT NULL)
   AND (GROUPING(status) = 1 OR status IS NOT NULL)
"""

RETAINED_CATEGORY_VERSIONS = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE loaded_at IS NOT NULL),
p AS (SELECT DISTINCT * FROM shop_products),
span AS (SELECT DATE_TRUNC('quarter', MIN(loaded_at)) AS first, DATE_TRUNC('quarter', MAX(loaded_at)) AS last FROM l),
quarters AS (
  SELECT CAST(UNNEST(GENERATE_SERIES(first, last, INTERVAL 3 MONTH)) AS DATE) AS version_quarter FROM span
  ORDER BY version_quarter DESC LIMIT 8
)
SELECT q.version_quarter, p.category AS product_category, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS nb_orders,
       CAST(SUM(CAST(l.quantity AS DECIMAL(10,0)) * CAST(l.unit_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_revenue
FROM quarters q JOIN l ON l.loaded_at < q.version_quarter + INTERVAL 3 MONTH LEFT JOIN p ON l.product_id = p.product_id
GROUP BY q.version_quarter, p.category
"""
