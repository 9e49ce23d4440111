SELECT DISTINCT event_id, user_id, isbn, book_rating, op, event_time, received_at, source
FROM rating_events
