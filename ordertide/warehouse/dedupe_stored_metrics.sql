SELECT window_start, product_category, revenue_per_window_per_category, avg_order_value_per_category,
       order_volume_per_continent, unique_products_ordered_per_window, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY window_start, product_category
    ORDER BY loaded_at DESC NULLS LAST, revenue_per_window_per_category DESC NULLS LAST,
             order_volume_per_continent DESC NULLS LAST, avg_order_value_per_category DESC NULLS LAST,
             unique_products_ordered_per_window DESC NULLS LAST) AS rn
  FROM metrics_in_30_seconds
  WHERE window_start IS NOT NULL AND product_category IS NOT NULL)
WHERE rn = 1
