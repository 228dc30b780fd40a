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
, g AS (
  SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start, product_category, CAST(sum(amount) * 100 AS HUGEINT) AS cents, count(*) AS n
  FROM orders GROUP BY 1, 2
)
SELECT window_start, product_category,
       CAST((sign(cents) * ((2 * abs(cents) + n) // (2 * n))) / 100 AS DECIMAL(10,2)) AS avg_order_value_per_category
FROM g
WHERE abs(sign(cents) * ((2 * abs(cents) + n) // (2 * n))) <= 9999999999
