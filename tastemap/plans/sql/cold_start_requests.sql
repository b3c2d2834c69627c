-- Distinct test keys whose user or product has no training row.
WITH tr AS (SELECT l.user_id, l.item_id, l.rating FROM rating_log l
            WHERE l.rating IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM test_ratings t WHERE t.user_id = l.user_id AND t.item_id = l.item_id)),
     k AS (SELECT user_id, item_id, count(*) AS test_rows FROM test_ratings GROUP BY 1, 2),
     f AS (SELECT k.*, user_id NOT IN (SELECT user_id FROM tr) AS missing_user,
                  item_id NOT IN (SELECT item_id FROM tr) AS missing_item FROM k)
SELECT user_id, item_id, missing_user, missing_item, test_rows FROM f WHERE missing_user OR missing_item
