-- uses: facts, market_cards
SELECT 'dim_track' AS table_name, track_id AS id, t.name, count(f.score) AS n_facts
FROM first_rows t LEFT JOIN facts f USING (track_id) GROUP BY ALL
UNION ALL
SELECT 'dim_artist', artist_id, artist_name, count(score)
FROM extract_credits LEFT JOIN facts USING (track_id) GROUP BY ALL
UNION ALL
SELECT 'dim_market', market, country_name, count(score)
FROM market_cards LEFT JOIN facts USING (market) GROUP BY ALL
