-- Lines without their file's header, carriage return removed.
WITH cl AS (SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value,
                   CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'train_') THEN 'train'
                        WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'test_') THEN 'test'
                        WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'truth_') THEN 'truth' END AS kind
            FROM rating_lines),
     hd AS (SELECT file_name, value AS header FROM cl WHERE line_no = 1 AND kind IN ('train', 'test')),
     body AS (SELECT cl.* FROM cl LEFT JOIN hd USING (file_name) WHERE hd.header IS NULL OR cl.value <> hd.header),
     fx AS (SELECT *, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM body),
     px AS (SELECT *, len(f) AS nf,
                   CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id_1,
                   CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id_2,
                   CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating
            FROM fx),
     cx AS (SELECT *, CASE WHEN value = '' THEN 'empty'
                           WHEN NOT CASE kind WHEN 'train' THEN nf = 4 WHEN 'test' THEN nf = 3 WHEN 'truth' THEN nf >= 2 ELSE false END THEN 'field_count'
                           WHEN id_1 IS NULL OR id_2 IS NULL THEN 'bad_id'
                           WHEN kind IN ('train', 'test') AND rating IS NULL THEN 'bad_rating' END AS reason
            FROM px WHERE kind IS NOT NULL)
SELECT file_name, line_no, value FROM body
