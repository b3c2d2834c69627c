-- Late or undated rows with their delay in whole seconds.
SELECT user_id, item_id, rating, rated_at, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM rating_log
WHERE rated_at IS NULL OR epoch_us(loaded_at) - epoch_us(rated_at) > CAST(86400000000 AS BIGINT)
