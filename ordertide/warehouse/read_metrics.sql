SELECT window_start, product_category, revenue_per_window_per_category, avg_order_value_per_category,
       order_volume_per_continent, unique_products_ordered_per_window, loaded_at
FROM metrics_in_30_seconds
