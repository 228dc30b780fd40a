SELECT window_start, product_category, count(*) AS copies
FROM metrics_in_30_seconds
WHERE window_start IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
