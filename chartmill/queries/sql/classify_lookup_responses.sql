WITH attempts AS (
    SELECT * FROM (SELECT DISTINCT artist_id, response_id, status, body FROM lookup_responses)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY response_id) <= 5
), deciding AS (
    SELECT artist_id, response_id,
           json_extract(if(status = 200 AND json_valid(body), body, NULL), '$.artists.items[0]') AS item
    FROM attempts
    WHERE status NOT IN (401, 429)
    QUALIFY response_id = min(response_id) OVER (PARTITION BY artist_id)
), answers AS (
    SELECT *, [g FOR g IN json_extract_string(item, '$.genres[*]') IF g IS NOT NULL] AS genres
    FROM (SELECT DISTINCT artist_id FROM attempts) LEFT JOIN deciding USING (artist_id)
), matched AS (
    SELECT artist_id, arg_min(label, rule_id) AS label
    FROM (SELECT artist_id, unnest(genres) AS element FROM answers)
    JOIN genre_rules ON rule_set = 'lookup' AND contains(lower(element), keyword)
    GROUP BY artist_id
)
SELECT artist_id, response_id, item IS NOT NULL AS found,
       if(item IS NOT NULL, coalesce(json_extract_string(item, '$.name'), ''), NULL) AS candidate_name,
       if(len(genres) > 0, array_to_string(genres, '|'), NULL) AS genres_raw,
       if(len(genres) > 0, coalesce(label, 'Other'), NULL) AS genre
FROM answers LEFT JOIN matched USING (artist_id)
