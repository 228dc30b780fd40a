SELECT * FROM metrics_in_30_seconds
WHERE window_start >= TIMESTAMP '2026-03-03 20:00:00' AND window_start < TIMESTAMP '2026-03-03 22:00:00'
