SELECT *, make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) AS window_start, make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % 30000000) + 30000000) % 30000000)) + INTERVAL 30 SECOND AS window_end
FROM order_events WHERE event_time IS NOT NULL
