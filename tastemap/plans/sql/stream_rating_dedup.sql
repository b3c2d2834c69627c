-- One copy of each distinct log row.
SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM rating_log
