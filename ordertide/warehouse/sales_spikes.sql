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
), windows AS (
  SELECT product_category, window_start, count(*) AS n, sum(amount) AS revenue FROM orders GROUP BY ALL
), spikes AS (
  SELECT * FROM windows w
  WHERE n >= 10 AND n * 120 > 5 * (
    SELECT count(*) FROM orders o
    WHERE o.product_category = w.product_category
      AND o.event_time >= w.window_start - INTERVAL 1 HOUR AND o.event_time < w.window_start)
), starts AS (
  SELECT *, coalesce(window_start - lag(window_start) OVER w <> INTERVAL 30 SECONDS, true) AS is_new
  FROM spikes WINDOW w AS (PARTITION BY product_category ORDER BY window_start)
), incidents AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY product_category ORDER BY window_start) AS incident FROM starts
)
SELECT product_category, min(window_start) AS started_at, max(window_start) + INTERVAL 30 SECONDS AS ended_at,
       CAST(sum(n) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, max(n) AS peak_orders
FROM incidents GROUP BY product_category, incident
