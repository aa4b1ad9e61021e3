-- uses: extract_credits
-- Each credited track's artists, and the weight of one of them: 1 / n, halves to even.
SELECT track_id, list(artist_name) AS members,
       string_agg(artist_name, ', ' ORDER BY artist_name) AS artist_names,
       (round_even(10000 / count(*), 0)::INT * 0.0001)::DECIMAL(5, 4) AS weight_factor
FROM extract_credits
GROUP BY track_id
