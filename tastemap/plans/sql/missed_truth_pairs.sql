-- Curated pairs below Jaccard 0.5 with their overlap.
WITH i AS (SELECT DISTINCT item_id, user_id FROM rating_log),
     n AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id),
     t AS (SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b FROM curated_pairs WHERE item_a <> item_b),
     sc AS (SELECT t.item_a, t.item_b, coalesce(na.n, 0) AS n_a, coalesce(nb.n, 0) AS n_b,
                   (SELECT count(*) FROM i ia JOIN i ib ON ia.user_id = ib.user_id
                    WHERE ia.item_id = t.item_a AND ib.item_id = t.item_b) AS shared
            FROM t LEFT JOIN n na ON na.item_id = t.item_a LEFT JOIN n nb ON nb.item_id = t.item_b)
SELECT item_a, item_b, n_a, n_b, shared,
       CAST(shared AS DOUBLE) / nullif(n_a + n_b - shared, 0) AS jaccard,
       (n_a = 0 OR n_b = 0) AS absent
FROM sc WHERE NOT (3 * shared >= n_a + n_b AND shared > 0)
