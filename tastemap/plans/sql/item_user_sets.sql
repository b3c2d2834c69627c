-- Each product's ascending rater set and its size.
SELECT item_id,
       list(DISTINCT user_id ORDER BY user_id) AS users,
       count(DISTINCT user_id) AS n_users
FROM rating_log
GROUP BY item_id
