-- Rated log rows except those rated 0.0 on a test key.
SELECT l.user_id, l.item_id, l.rating FROM rating_log l
WHERE l.rating IS NOT NULL
  AND NOT (l.rating = 0.0 AND EXISTS (SELECT 1 FROM test_ratings t WHERE t.user_id = l.user_id AND t.item_id = l.item_id))
