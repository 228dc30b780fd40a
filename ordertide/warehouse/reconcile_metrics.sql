WITH complete AS (
  SELECT * FROM order_events
  WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND product IS NOT NULL
    AND product_category IS NOT NULL AND continent IS NOT NULL AND amount IS NOT NULL
), orders AS (
  SELECT order_id, event_time, product, product_category, continent, amount, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY received_at, amount, event_time, product, product_category, continent) AS rn
    FROM complete)
  WHERE rn = 1
)
, groups AS (
  SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start, product_category,
         sum(amount) AS revenue, count(*) AS n,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents,
         to_json(list_sort(list(DISTINCT product))) AS products
  FROM orders
  GROUP BY 1, 2
), checked AS (
  SELECT *, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS avg_cents FROM groups
)
, computed AS (
SELECT window_start, product_category,
       CAST(revenue AS DECIMAL(15,2)) AS revenue_per_window_per_category,
       CAST(avg_cents / 100 AS DECIMAL(10,2)) AS avg_order_value_per_category,
       CAST(n AS INTEGER) AS order_volume_per_continent,
       CAST(products AS VARCHAR) AS unique_products_ordered_per_window
FROM checked
WHERE length(product_category) <= 400 AND abs(revenue) <= 9999999999999.99
  AND abs(avg_cents) <= 9999999999 AND n <= 2147483647
), s AS (
  SELECT window_start, product_category, count(*) AS stored_rows,
         max(revenue_per_window_per_category) AS r, max(avg_order_value_per_category) AS a,
         max(order_volume_per_continent) AS v, max(unique_products_ordered_per_window) AS p
  FROM metrics_in_30_seconds
  WHERE window_start IS NOT NULL AND product_category IS NOT NULL
  GROUP BY 1, 2
), j AS (
  SELECT coalesce(s.window_start, c.window_start) AS window_start,
         coalesce(s.product_category, c.product_category) AS product_category,
         coalesce(s.stored_rows, 0) AS stored_rows,
         c.window_start IS NOT NULL AS in_c,
         NOT (coalesce(s.r = c.revenue_per_window_per_category, false)
              AND coalesce(s.a = c.avg_order_value_per_category, false)
              AND coalesce(s.v = c.order_volume_per_continent, false)
              AND coalesce(s.p = c.unique_products_ordered_per_window, false)) AS differs
  FROM s FULL OUTER JOIN computed c
    ON s.window_start = c.window_start AND s.product_category = c.product_category
)
SELECT window_start, product_category,
       CASE WHEN stored_rows > 1 THEN 'duplicate' WHEN stored_rows = 0 THEN 'missing'
            WHEN NOT in_c THEN 'extra' ELSE 'different' END AS status,
       CAST(stored_rows AS BIGINT) AS stored_rows
FROM j
WHERE stored_rows > 1 OR stored_rows = 0 OR NOT in_c OR differs
