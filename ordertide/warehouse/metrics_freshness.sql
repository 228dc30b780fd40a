SELECT CAST(window_start AS DATE) AS window_date, count(*) AS stored_rows,
       max(window_start) AS latest_window_start, max(loaded_at) AS latest_loaded_at,
       CAST(count(*) - count(loaded_at) AS BIGINT) AS rows_without_load_time,
       CAST((epoch_us(max(loaded_at)) - epoch_us(max(window_start)) - 30000000) / 1000000 AS DECIMAL(20,6))
         AS load_lag_seconds
FROM metrics_in_30_seconds
WHERE window_start IS NOT NULL
GROUP BY 1
