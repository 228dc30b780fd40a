WITH complete AS (
  SELECT * FROM order_events
  WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND product IS NOT NULL
    AND product_category IS NOT NULL AND continent IS NOT NULL AND amount IS NOT NULL
), orders AS (
  SELECT *, make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY received_at, amount, event_time, product, product_category, continent) AS rn
    FROM complete)
  WHERE rn = 1
), ranked AS (
  SELECT product_category, abs(amount) AS size, row_number() OVER (PARTITION BY product_category ORDER BY abs(amount)) AS i,
         count(*) OVER (PARTITION BY product_category) AS n
  FROM orders
), usual AS (
  SELECT product_category, CAST(sum(size) * (3 - count(*)) / 2 AS DECIMAL(13,3)) AS usual_amount
  FROM ranked WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY product_category
), marked AS (
  SELECT *, abs(amount) > 100 * usual_amount AS odd FROM orders JOIN usual USING (product_category)
), sums AS (
  SELECT window_start, product_category, CAST(sum(amount) AS DECIMAL(22,2)) AS window_revenue,
         CAST(coalesce(sum(amount) FILTER (NOT odd), 0) AS DECIMAL(22,2)) AS clean_revenue
  FROM marked GROUP BY ALL
)
SELECT order_id, window_start, product_category, amount, usual_amount, window_revenue, clean_revenue
FROM marked JOIN sums USING (window_start, product_category) WHERE odd
