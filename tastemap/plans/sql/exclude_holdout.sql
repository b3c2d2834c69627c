-- Rated log rows whose key is not a test key.
WITH tr AS (SELECT l.user_id, l.item_id, l.rating FROM rating_log l
            WHERE l.rating IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM test_ratings t WHERE t.user_id = l.user_id AND t.item_id = l.item_id))
SELECT * FROM tr
