-- Data-quality counts of the rating log.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)) AS off_scale,
       count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT user_id, item_id, rating, rated_at, loaded_at FROM rating_log))) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM rating_log GROUP BY user_id, item_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE rated_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(rated_at) > CAST(86400000000 AS BIGINT)) AS late_rows,
       count(*) FILTER (WHERE loaded_at < rated_at) AS loaded_before_rated
FROM rating_log
