-- uses: genre_hierarchy
-- The artist dimension without its surrogate keys.
SELECT artist_id, name, genre AS genre_raw, macro_genre
FROM credited_artists
JOIN enrich_from_lookups USING (artist_id)
LEFT JOIN genre_hierarchy ON genre = genre_name
