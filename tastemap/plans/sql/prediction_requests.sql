-- Test keys with the rating hidden, repeats kept.
SELECT user_id, item_id FROM test_ratings
