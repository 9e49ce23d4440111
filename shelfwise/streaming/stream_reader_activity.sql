WITH events AS (
  SELECT DISTINCT * FROM rating_events)
SELECT user_id, count(*) AS n_events,
       count(*) FILTER (WHERE op = 'rate') AS n_rate,
       count(*) FILTER (WHERE op = 'unrate') AS n_unrate,
       min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM events WHERE user_id IS NOT NULL
GROUP BY user_id
