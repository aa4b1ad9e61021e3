-- uses: enrich_from_lookups
WITH donors AS (
    SELECT track_id, genre, artist_name
    FROM extract_credits JOIN enrich_from_lookups USING (artist_id)
    WHERE genre IS NOT NULL
    QUALIFY credit_pos = min(credit_pos) OVER (PARTITION BY track_id)
)
SELECT track_id, coalesce(c.genre, d.genre) AS genre,
       CASE WHEN c.genre IS NOT NULL THEN 'catalogue'
            WHEN d.genre IS NOT NULL THEN 'artist' END AS source,
       if(c.genre IS NULL, artist_name, NULL) AS donor
FROM first_rows
LEFT JOIN classify_catalogue_tags c USING (track_id)
LEFT JOIN donors d USING (track_id)
