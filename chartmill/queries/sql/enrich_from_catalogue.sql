-- uses: credited_artists, catalogue_artist_vote
WITH from_tracks AS (
    SELECT artist_id, genre
    FROM extract_credits JOIN classify_catalogue_tags USING (track_id)
    WHERE genre IS NOT NULL
    GROUP BY artist_id, genre
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, genre) = 1
)
SELECT 'track' AS kind, track_id AS id, genre, if(genre IS NULL, NULL, 'catalogue') AS source
FROM first_rows LEFT JOIN classify_catalogue_tags USING (track_id)
UNION ALL
SELECT 'artist', artist_id, coalesce(v.genre, t.genre),
       CASE WHEN v.genre IS NOT NULL THEN 'catalogue' WHEN t.genre IS NOT NULL THEN 'tracks' END
FROM credited_artists a
LEFT JOIN catalogue_artist_vote v ON v.artist = a.name
LEFT JOIN from_tracks t USING (artist_id)
