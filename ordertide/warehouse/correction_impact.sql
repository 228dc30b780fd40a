WITH complete AS (
  SELECT *, make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start
  FROM order_events
  WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND product IS NOT NULL
    AND product_category IS NOT NULL AND continent IS NOT NULL AND amount IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id ORDER BY received_at, amount, event_time, product, product_category, continent) AS f,
    row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, amount, event_time, product, product_category, continent) AS l
  FROM complete
), first_side AS (
  SELECT window_start, product_category, count(*) AS n, sum(amount) AS r FROM ranked WHERE f = 1 GROUP BY ALL
), last_side AS (
  SELECT window_start, product_category, count(*) AS n, sum(amount) AS r FROM ranked WHERE l = 1 GROUP BY ALL
), both_sides AS (
  SELECT window_start, product_category, coalesce(a.n, 0) AS first_orders, coalesce(b.n, 0) AS last_orders,
         CAST(coalesce(a.r, 0) AS DECIMAL(22,2)) AS first_revenue, CAST(coalesce(b.r, 0) AS DECIMAL(22,2)) AS last_revenue
  FROM first_side a FULL JOIN last_side b USING (window_start, product_category)
)
SELECT * FROM both_sides WHERE first_orders <> last_orders OR first_revenue <> last_revenue
