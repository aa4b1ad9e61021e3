-- uses: facts
SELECT artist_name, year, count(*) AS n_facts, count(DISTINCT track_id) AS n_tracks,
       sum(score)::BIGINT AS full_points,
       sum(score * weight_factor)::DECIMAL(24, 4) AS weighted_points
FROM facts JOIN extract_credits USING (track_id) JOIN line_ups USING (track_id)
GROUP BY artist_name, year
