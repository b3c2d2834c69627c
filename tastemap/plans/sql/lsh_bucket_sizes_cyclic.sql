-- Buckets of the legacy Jaccard banding shared by two or more products.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x
           FROM (SELECT DISTINCT user_id FROM rating_log)),
     m AS (SELECT count(*) AS m FROM u),
     i AS (SELECT DISTINCT item_id, user_id FROM rating_log),
     h AS (SELECT i.item_id, g.k,
                  least(min(CASE WHEN g.k = 0 THEN u.x ELSE (g.k * u.x + g.k) % m.m END), 10000) AS v
           FROM i JOIN u USING (user_id) CROSS JOIN m CROSS JOIN range(51) AS g(k)
           GROUP BY i.item_id, g.k),
     b AS (SELECT item_id, k // 5 AS band, list(v ORDER BY k) AS band_key FROM h GROUP BY item_id, k // 5),
     c AS (SELECT x.item_id AS item_a, y.item_id AS item_b, CAST(count(*) AS INTEGER) AS shared_bands
           FROM b x JOIN b y ON x.band = y.band AND x.band_key = y.band_key AND x.item_id < y.item_id
           GROUP BY 1, 2)
SELECT CAST(band AS INTEGER) AS band, band_key, count(*) AS n_items, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS bucket_pairs
FROM b GROUP BY band, band_key HAVING count(*) >= 2
