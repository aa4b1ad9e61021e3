-- uses: extract_credits
SELECT DISTINCT artist_id, artist_name AS name FROM extract_credits
