WITH events AS (
  SELECT DISTINCT * FROM rating_events),
delays AS (
  SELECT source, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM events)
SELECT source, count(*) AS n_events,
       count(*) FILTER (WHERE delay > 3600) AS n_late_1h,
       count(*) FILTER (WHERE delay > 86400) AS n_late_24h,
       count(*) FILTER (WHERE delay < 0) AS n_negative,
       max(delay) AS max_delay_s
FROM delays GROUP BY source
