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
  SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start, product_category, sum(amount) AS revenue, count(*) AS n,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents
  FROM orders GROUP BY 1, 2
), r AS (
  SELECT *, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS avg_cents FROM g
), reasons AS (
  SELECT *, list_sort(list_filter([
           CASE WHEN length(product_category) > 400 THEN 'category_too_long' END,
           CASE WHEN abs(revenue) > 9999999999999.99 THEN 'revenue_too_large' END,
           CASE WHEN abs(avg_cents) > 9999999999 THEN 'average_too_large' END,
           CASE WHEN n > 2147483647 THEN 'volume_too_large' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r
)
SELECT window_start, product_category, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(n AS BIGINT) AS order_count,
       CAST(avg_cents / 100 AS DECIMAL(22,2)) AS average, reasons
FROM reasons WHERE len(reasons) > 0
