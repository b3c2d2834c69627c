-- Products numbered 0..n-1 by ascending id.
SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS BIGINT) AS item_index
FROM (SELECT DISTINCT item_id FROM rating_log)
