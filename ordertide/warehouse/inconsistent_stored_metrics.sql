WITH complete AS (
  SELECT * FROM metrics_in_30_seconds
  WHERE window_start IS NOT NULL AND product_category IS NOT NULL AND revenue_per_window_per_category IS NOT NULL
    AND avg_order_value_per_category IS NOT NULL AND order_volume_per_continent IS NOT NULL
    AND unique_products_ordered_per_window IS NOT NULL
), parsed AS (
  SELECT *,
         CASE WHEN json_valid(unique_products_ordered_per_window)
                   AND json_type(unique_products_ordered_per_window::JSON) = 'ARRAY'
                   AND list_bool_and(list_transform(json_type(unique_products_ordered_per_window::JSON, '$[*]'),
                                                    lambda t: t = 'VARCHAR'))
              THEN from_json(unique_products_ordered_per_window, '["VARCHAR"]') END AS items
  FROM complete
), judged AS (
  SELECT *,
         items IS NOT NULL
           AND CAST(to_json(list_sort(list_distinct(items))) AS VARCHAR) = unique_products_ordered_per_window
           AS canonical
  FROM parsed
), problems AS (
  SELECT * EXCLUDE (items, canonical),
         list_sort(list_filter([
           CASE WHEN order_volume_per_continent < 1 THEN 'volume_not_positive' END,
           CASE WHEN order_volume_per_continent >= 1
                 AND sign(revenue_per_window_per_category) * ((2 * abs(CAST(revenue_per_window_per_category * 100 AS HUGEINT))
                     + order_volume_per_continent) // (2 * order_volume_per_continent))
                     <> CAST(avg_order_value_per_category * 100 AS HUGEINT)
                THEN 'average_mismatch' END,
           CASE WHEN NOT canonical THEN 'products_not_canonical' END,
           CASE WHEN canonical AND len(items) > order_volume_per_continent THEN 'more_products_than_orders' END
         ], lambda x: x IS NOT NULL)) AS problems
  FROM judged
)
SELECT * FROM problems WHERE len(problems) > 0
