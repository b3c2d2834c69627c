-- Distinct (product, user) pairs of the rating log, whatever the rating.
SELECT DISTINCT item_id, user_id FROM rating_log
