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
SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 3600000000) + 3600000000) % 3600000000)) AS hour_start, count(*) AS orders,
       CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS BIGINT) AS late_orders,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN is_late THEN amount END), 0) AS DECIMAL(22,2)) AS late_revenue,
       CAST(sum(CASE WHEN is_late THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS late_order_share
FROM marked GROUP BY 1
