SELECT * FROM (
  SELECT *, list_sort(list_filter([
           CASE WHEN window_start IS NULL THEN 'null:window_start' END,
           CASE WHEN product_category IS NULL THEN 'null:product_category' END,
           CASE WHEN revenue_per_window_per_category IS NULL THEN 'null:revenue_per_window_per_category' END,
           CASE WHEN avg_order_value_per_category IS NULL THEN 'null:avg_order_value_per_category' END,
           CASE WHEN order_volume_per_continent IS NULL THEN 'null:order_volume_per_continent' END,
           CASE WHEN unique_products_ordered_per_window IS NULL THEN 'null:unique_products_ordered_per_window' END,
           CASE WHEN length(product_category) > 400 THEN 'category_too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM metrics_in_30_seconds)
WHERE len(reasons) > 0
