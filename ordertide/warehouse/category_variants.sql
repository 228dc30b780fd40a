WITH complete AS (
  SELECT * FROM order_events
  WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND product IS NOT NULL
    AND product_category IS NOT NULL AND continent IS NOT NULL AND amount IS NOT NULL
), orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY received_at, amount, event_time, product, product_category, continent) AS rn
    FROM complete)
  WHERE rn = 1
)
SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start,
       lower(trim(product_category, ' ')) AS folded_category,
       list_sort(list(DISTINCT product_category)) AS variants,
       CAST(count(DISTINCT product_category) AS INTEGER) AS variant_count,
       count(*) AS orders
FROM orders
GROUP BY 1, 2
HAVING count(DISTINCT product_category) > 1
