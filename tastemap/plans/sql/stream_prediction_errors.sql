-- Errors of the delivered predictions by the day on which each key's first rating arrived.
WITH predicted AS (SELECT user_id, item_id, avg(prediction) AS prediction FROM scorer_output WHERE prediction IS NOT NULL GROUP BY ALL),
     judged AS (SELECT user_id, item_id, rating, loaded_at FROM rating_log WHERE rating IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY loaded_at, rating) = 1)
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS n, avg(rating - prediction) AS mean_error, sqrt(avg((rating - prediction) ** 2)) AS rmse_raw
FROM judged JOIN predicted USING (user_id, item_id) GROUP BY ALL
