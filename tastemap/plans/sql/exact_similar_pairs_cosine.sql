-- All pairs with cosine of rater sets at least 0.5, by a plain self-join on user.
WITH i AS (SELECT DISTINCT item_id, user_id FROM rating_log),
     ap AS (SELECT a.item_id AS item_a, b.item_id AS item_b FROM i a JOIN i b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2),
     n AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id),
     kk AS (SELECT p.item_a, p.item_b, count(*) AS k
            FROM ap p JOIN i ia ON ia.item_id = p.item_a
                         JOIN i ib ON ib.item_id = p.item_b AND ib.user_id = ia.user_id
            GROUP BY 1, 2),
     s AS (SELECT kk.item_a, kk.item_b, kk.k, na.n AS na, nb.n AS nb
           FROM kk JOIN n na ON na.item_id = kk.item_a JOIN n nb ON nb.item_id = kk.item_b),
     e AS (SELECT item_a, item_b, k AS shared, na AS n_a, nb AS n_b, CAST(k / sqrt(na * nb) AS DOUBLE) AS similarity FROM s WHERE 4 * k * k >= na * nb)
SELECT * FROM e
