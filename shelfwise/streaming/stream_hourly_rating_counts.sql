WITH events AS (
  SELECT DISTINCT * FROM rating_events),
marked AS (
  SELECT *, received_at > event_time + INTERVAL 24 HOUR AS too_late,
         date_trunc('hour', event_time) AS window_start
  FROM events)
SELECT window_start,
       count(*) FILTER (WHERE NOT too_late AND op = 'rate') AS n_rate,
       count(*) FILTER (WHERE NOT too_late AND op = 'unrate') AS n_unrate,
       count(DISTINCT user_id) FILTER (WHERE NOT too_late) AS n_readers,
       count(*) FILTER (WHERE too_late) AS n_late
FROM marked GROUP BY window_start
