SELECT * FROM metrics_in_30_seconds
WHERE window_start = TIMESTAMP '2026-03-03 20:00:30' AND product_category = 'Electronics'
