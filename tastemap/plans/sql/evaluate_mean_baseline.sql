-- Evaluation report of (user mean + product mean)/2 stand-in predictions.
WITH tr AS (SELECT l.user_id, l.item_id, l.rating FROM rating_log l
            WHERE l.rating IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM test_ratings t WHERE t.user_id = l.user_id AND t.item_id = l.item_id)),
     um AS (SELECT user_id, avg(rating) AS um FROM tr GROUP BY 1),
     im AS (SELECT item_id, avg(rating) AS im FROM tr GROUP BY 1),
     pk AS (SELECT k.user_id, k.item_id, (um.um + im.im) / 2 AS prediction
            FROM (SELECT DISTINCT user_id, item_id FROM test_ratings) k JOIN um USING (user_id) JOIN im USING (item_id)),
     ja AS (SELECT t.user_id, t.item_id, t.rating, pk.prediction FROM test_ratings t JOIN pk USING (user_id, item_id)),
     rg AS (SELECT count(*) AS n_scored, min(prediction) AS lo, max(prediction) AS hi FROM ja),
     re AS (SELECT ja.*, rating - CASE WHEN rg.hi > rg.lo THEN (prediction - rg.lo) / (rg.hi - rg.lo) * 4 + 1 END AS error
            FROM ja CROSS JOIN rg)
SELECT nr.n_requests, rg.n_scored, nr.n_requests - rg.n_scored AS n_unscored, rg.lo, rg.hi,
       (SELECT sqrt(avg(error * error)) FROM re) AS rmse_scaled,
       (SELECT sqrt(avg((rating - prediction) * (rating - prediction))) FROM re) AS rmse_raw,
       (SELECT count(*) FROM re WHERE abs(error) >= 0 AND abs(error) < 1) AS bin_0,
       (SELECT count(*) FROM re WHERE abs(error) >= 1 AND abs(error) < 2) AS bin_1,
       (SELECT count(*) FROM re WHERE abs(error) >= 2 AND abs(error) < 3) AS bin_2,
       (SELECT count(*) FROM re WHERE abs(error) >= 3 AND abs(error) < 4) AS bin_3,
       (SELECT count(*) FROM re WHERE abs(error) >= 4) AS bin_4
FROM rg CROSS JOIN (SELECT count(*) AS n_requests FROM test_ratings) nr
