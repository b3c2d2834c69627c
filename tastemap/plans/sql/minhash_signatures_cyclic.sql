-- 51-value signatures under h_0(x) = x, h_i(x) = (i*x + i) mod m, capped at 10000.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x
           FROM (SELECT DISTINCT user_id FROM rating_log)),
     m AS (SELECT count(*) AS m FROM u),
     i AS (SELECT DISTINCT item_id, user_id FROM rating_log),
     h AS (SELECT i.item_id, g.k,
                  min(CASE WHEN g.k = 0 THEN u.x ELSE (g.k * u.x + g.k) % m.m END) AS v
           FROM i JOIN u USING (user_id) CROSS JOIN m CROSS JOIN range(51) AS g(k)
           GROUP BY i.item_id, g.k)
SELECT item_id, list(CAST(least(v, 10000) AS BIGINT) ORDER BY k) AS signature
FROM h GROUP BY item_id
