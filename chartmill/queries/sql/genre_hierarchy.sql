-- uses: propagate_track_genres
-- The genre dimension without its surrogate key.
SELECT genre AS genre_name,
       coalesce((SELECT arg_min(label, rule_id) FROM genre_rules
                 WHERE rule_set = 'macro' AND contains(lower(genre), keyword)), 'Other') AS macro_genre,
       count(track_id) AS n_tracks, count(artist_id) AS n_artists
FROM (SELECT * FROM propagate_track_genres UNION ALL BY NAME SELECT * FROM enrich_from_lookups)
WHERE genre IS NOT NULL
GROUP BY genre
