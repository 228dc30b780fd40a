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
, arrivals AS (
  SELECT received_at, max(event_time) AS m FROM orders GROUP BY received_at
), scan AS (
  SELECT received_at,
         max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM arrivals
), marked AS (
  SELECT o.*, s.before - INTERVAL 60 SECOND AS watermark,
         coalesce(o.event_time < s.before - INTERVAL 60 SECOND, false) AS is_late
  FROM orders o JOIN scan s USING (received_at)
)
, on_time AS (SELECT * FROM marked WHERE NOT is_late)
, groups AS (
  SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start, product_category,
         sum(amount) AS revenue, count(*) AS n,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents,
         to_json(list_sort(list(DISTINCT product))) AS products
  FROM on_time
  GROUP BY 1, 2
), checked AS (
  SELECT *, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS avg_cents FROM groups
)
SELECT window_start, product_category,
       CAST(revenue AS DECIMAL(15,2)) AS revenue_per_window_per_category,
       CAST(avg_cents / 100 AS DECIMAL(10,2)) AS avg_order_value_per_category,
       CAST(n AS INTEGER) AS order_volume_per_continent,
       CAST(products AS VARCHAR) AS unique_products_ordered_per_window
FROM checked
WHERE length(product_category) <= 400 AND abs(revenue) <= 9999999999999.99
  AND abs(avg_cents) <= 9999999999 AND n <= 2147483647
