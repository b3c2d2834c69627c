-- Users numbered 0..m-1 by ascending id.
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_index
FROM (SELECT DISTINCT user_id FROM rating_log)
