-- Distinct raters and rows per product.
SELECT item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_rows FROM rating_log GROUP BY item_id
