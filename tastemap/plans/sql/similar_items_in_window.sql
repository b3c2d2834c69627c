-- Pairs of products with Jaccard >= 0.5 among the raters of each year, and of all three.
WITH windows(from_day, to_day) AS (VALUES (DATE '2023-01-01', DATE '2024-01-01'), (DATE '2024-01-01', DATE '2025-01-01'),
                                          (DATE '2025-01-01', DATE '2026-01-01'), (DATE '2023-01-01', DATE '2026-01-01')),
     sets AS (SELECT DISTINCT from_day, to_day, item_id, user_id FROM rating_log JOIN windows ON rated_at >= from_day AND rated_at < to_day),
     sized AS (SELECT *, count(*) OVER (PARTITION BY from_day, to_day, item_id) AS n FROM sets)
SELECT a.from_day, a.to_day, a.item_id AS item_a, b.item_id AS item_b,
       count(*)::DOUBLE / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.from_day = b.from_day AND a.to_day = b.to_day AND a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL HAVING 3 * count(*) >= any_value(a.n) + any_value(b.n)
