-- uses: enrich_from_catalogue, resume_artist_lookups
WITH complete_log AS (
    SELECT artist_id, log_seq, regexp_replace(genre, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS found
    FROM (SELECT * FROM lookup_log UNION ALL BY NAME SELECT * FROM resume_artist_lookups)
), latest AS (
    SELECT artist_id AS id, last(found ORDER BY log_seq NULLS LAST) AS found
    FROM complete_log
    WHERE found <> ''
    GROUP BY artist_id
)
SELECT id AS artist_id, genre AS genre_before, coalesce(found, genre) AS genre,
       if(found IS NULL, source, 'lookup') AS source
FROM enrich_from_catalogue LEFT JOIN latest USING (id)
WHERE kind = 'artist'
