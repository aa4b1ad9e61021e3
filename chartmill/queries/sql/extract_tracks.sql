-- uses: first_rows
SELECT track_id, name, album_id, duration_ms, coalesce(is_explicit, true) AS is_explicit,
       danceability, energy, valence, acousticness, speechiness, liveness, instrumentalness,
       tempo, loudness, key, mode, time_signature
FROM first_rows
