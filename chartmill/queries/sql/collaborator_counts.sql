-- uses: extract_credits
-- How many other artists share a track with each artist.
SELECT a.artist_name, count(DISTINCT b.artist_name) - 1 AS n_collaborators
FROM extract_credits a JOIN extract_credits b USING (track_id)
GROUP BY a.artist_name
