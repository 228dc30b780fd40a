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
), sold AS (
  SELECT CAST(event_time AS DATE) AS day, product_category, product, count(*) AS orders,
         CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
  FROM orders GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY day, product_category ORDER BY orders DESC, revenue DESC, product) AS place
  FROM sold
)
SELECT day, product_category, CAST(place AS INTEGER) AS place, product, orders, revenue FROM placed WHERE place <= 10
