-- Data-quality counts of the test file.
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating FROM test_ratings)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT 1 FROM test_ratings GROUP BY user_id, item_id HAVING count(DISTINCT rating) >= 2)) AS conflicting_keys,
       count(*) FILTER (WHERE rating NOT IN (1, 2, 3, 4, 5)) AS off_scale,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM test_ratings) k
         WHERE EXISTS (SELECT 1 FROM rating_log l WHERE l.user_id = k.user_id AND l.item_id = k.item_id)) AS keys_in_log,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM rating_log)) AS cold_user_rows,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM rating_log)) AS cold_item_rows
FROM test_ratings
