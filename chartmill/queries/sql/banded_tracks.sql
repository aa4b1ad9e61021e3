-- uses: extract_tracks, propagate_track_genres
-- The track dimension without its surrogate keys.
SELECT track_id, name, duration_ms, is_explicit, danceability, energy, valence,
       CASE WHEN valence > 0.7 THEN 'High' WHEN valence >= 0.3 THEN 'Medium'
            WHEN valence < 0.3 THEN 'Low' END AS mood_band,
       CASE WHEN energy > 0.7 THEN 'High' WHEN energy >= 0.3 THEN 'Medium'
            WHEN energy < 0.3 THEN 'Low' END AS energy_band,
       mood_band AS valence_band, genre
FROM extract_tracks JOIN propagate_track_genres USING (track_id)
