SELECT product_category,
       CAST(sum(revenue_per_window_per_category) AS DECIMAL(25,2)) AS revenue,
       CAST(sum(order_volume_per_continent) AS BIGINT) AS orders,
       count(*) AS stored_rows
FROM metrics_in_30_seconds
WHERE window_start >= TIMESTAMP '2026-03-03 20:00:00' AND window_start < TIMESTAMP '2026-03-03 22:00:00'
  AND product_category IS NOT NULL
GROUP BY 1
