-- Hash function i maps user u to (a * u + c) mod (2^31 - 1), with a and c drawn from SHA-256.
WITH raters AS (
    SELECT DISTINCT item_id, (user_id % 2147483647 + 2147483647) % 2147483647 AS u
    FROM rating_log WHERE item_id IS NOT NULL AND user_id IS NOT NULL
),
hashes AS (
    SELECT i,
        1 + ('0x' || left(sha256('42:a:' || i), 15))::BIGINT % 2147483646 AS a,
        ('0x' || left(sha256('42:c:' || i), 15))::BIGINT % 2147483647 AS c
    FROM range(96) t(i)
),
signatures AS (
    SELECT item_id, i, min((a * u + c) % 2147483647) AS v FROM raters CROSS JOIN hashes GROUP BY item_id, i
),
bands AS (
    SELECT 'jaccard' AS measure, item_id, i // 3 AS band, list(v ORDER BY i) AS key
    FROM signatures WHERE i < 24 * 3 GROUP BY ALL
    UNION ALL
    SELECT 'cosine', item_id, i // 2, list(v ORDER BY i) FROM signatures WHERE i < 48 * 2 GROUP BY ALL
)
SELECT x.measure, x.item_id AS item_a, y.item_id AS item_b, count(*)::INTEGER AS shared_bands
FROM bands x JOIN bands y ON x.measure = y.measure AND x.band = y.band AND x.key = y.key AND x.item_id < y.item_id
GROUP BY ALL
