WITH RECURSIVE
raters AS (SELECT DISTINCT item_id, user_id FROM rating_log WHERE item_id IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT item_id, count(*) AS n FROM raters GROUP BY item_id),
shared AS (
    SELECT a.item_id AS a, b.item_id AS b, count(*) AS k
    FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.item_id = a JOIN sizes y ON y.item_id = b WHERE 3 * k >= x.n + y.n
),
reached AS (
    SELECT a AS item_id, b AS other FROM links
    UNION
    SELECT r.item_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
-- Every product of a group reaches itself through a neighbour.
SELECT item_id, min(other) AS group_id, count(*) AS n_items FROM reached GROUP BY item_id
