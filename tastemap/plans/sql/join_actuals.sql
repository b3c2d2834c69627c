-- Each test row with the mean non-null delivered prediction of its key.
WITH pk AS (SELECT user_id, item_id, avg(prediction) AS prediction FROM scorer_output
            WHERE prediction IS NOT NULL GROUP BY 1, 2),
     ja AS (SELECT t.user_id, t.item_id, t.rating, pk.prediction FROM test_ratings t JOIN pk USING (user_id, item_id))
SELECT * FROM ja
