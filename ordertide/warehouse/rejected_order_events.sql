SELECT *, list_sort(list_filter([
         CASE WHEN order_id IS NULL THEN 'null:order_id' END,
         CASE WHEN event_time IS NULL THEN 'null:event_time' END,
         CASE WHEN product IS NULL THEN 'null:product' END,
         CASE WHEN product_category IS NULL THEN 'null:product_category' END,
         CASE WHEN continent IS NULL THEN 'null:continent' END,
         CASE WHEN amount IS NULL THEN 'null:amount' END], lambda x: x IS NOT NULL)) AS reasons
FROM order_events
WHERE order_id IS NULL OR event_time IS NULL OR product IS NULL
   OR product_category IS NULL OR continent IS NULL OR amount IS NULL
