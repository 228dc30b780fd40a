SELECT * FROM metrics_in_30_seconds WHERE product_category IN ('Electronics', 'Garden & Outdoor')
