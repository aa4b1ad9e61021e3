-- uses: line_ups
-- The artist bridge without its surrogate key.
SELECT artist_names AS members, artist_name, weight_factor, count(*) AS n_tracks
FROM line_ups JOIN extract_credits USING (track_id)
GROUP BY artist_names, artist_name, weight_factor
