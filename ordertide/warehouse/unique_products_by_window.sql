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
SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start,
       CAST(to_json(list_sort(list(DISTINCT product))) AS VARCHAR) AS unique_products,
       CAST(count(DISTINCT product) AS INTEGER) AS unique_product_count
FROM orders GROUP BY 1
