-- Curated pairs as a set of unordered pairs without self-pairs.
WITH t AS (SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b FROM curated_pairs WHERE item_a <> item_b)
SELECT * FROM t
