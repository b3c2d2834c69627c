-- Absolute rescaled errors in five bins.
WITH pk AS (SELECT user_id, item_id, avg(prediction) AS prediction FROM scorer_output
            WHERE prediction IS NOT NULL GROUP BY 1, 2),
     ja AS (SELECT t.user_id, t.item_id, t.rating, pk.prediction FROM test_ratings t JOIN pk USING (user_id, item_id)),
     rg AS (SELECT count(*) AS n_scored, min(prediction) AS lo, max(prediction) AS hi FROM ja),
     rs AS (SELECT ja.*, CASE WHEN rg.hi > rg.lo THEN (prediction - rg.lo) / (rg.hi - rg.lo) * 4 + 1 END AS scaled_prediction
            FROM ja CROSS JOIN rg),
     re AS (SELECT *, rating - scaled_prediction AS error, abs(rating - scaled_prediction) AS abs_error FROM rs)
SELECT CAST(g.b AS INTEGER) AS bin, CAST(g.b AS DOUBLE) AS lower,
       (SELECT count(*) FROM re WHERE abs_error IS NOT NULL AND least(floor(abs_error), 4) = g.b) AS n
FROM range(5) AS g(b)
