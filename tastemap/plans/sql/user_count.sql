-- Exact distinct users, products, interactions and the plain row count.
SELECT count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT item_id, user_id FROM rating_log)) AS n_interactions,
       count(*) AS n_rows
FROM rating_log
