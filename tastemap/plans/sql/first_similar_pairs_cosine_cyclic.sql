-- First three verified pairs of the legacy cosine job in id order.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x
           FROM (SELECT DISTINCT user_id FROM rating_log)),
     m AS (SELECT count(*) AS m FROM u),
     i AS (SELECT DISTINCT item_id, user_id FROM rating_log),
     h AS (SELECT i.item_id, g.k,
                  least(min(CASE WHEN g.k = 0 THEN u.x ELSE (g.k * u.x + g.k) % m.m END), 10000) AS v
           FROM i JOIN u USING (user_id) CROSS JOIN m CROSS JOIN range(31) AS g(k)
           GROUP BY i.item_id, g.k),
     b AS (SELECT item_id, k // 3 AS band, list(v ORDER BY k) AS band_key FROM h GROUP BY item_id, k // 3),
     c AS (SELECT x.item_id AS item_a, y.item_id AS item_b, CAST(count(*) AS INTEGER) AS shared_bands
           FROM b x JOIN b y ON x.band = y.band AND x.band_key = y.band_key AND x.item_id < y.item_id
           GROUP BY 1, 2),
     n AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id),
     kk AS (SELECT p.item_a, p.item_b, count(*) AS k
            FROM c p JOIN i ia ON ia.item_id = p.item_a
                         JOIN i ib ON ib.item_id = p.item_b AND ib.user_id = ia.user_id
            GROUP BY 1, 2),
     s AS (SELECT kk.item_a, kk.item_b, kk.k, na.n AS na, nb.n AS nb
           FROM kk JOIN n na ON na.item_id = kk.item_a JOIN n nb ON nb.item_id = kk.item_b),
     f AS (SELECT item_a, item_b, CAST(k / sqrt(na * nb) AS DOUBLE) AS similarity FROM s WHERE 4 * k * k >= na * nb)
SELECT * FROM f ORDER BY item_a, item_b LIMIT 3
