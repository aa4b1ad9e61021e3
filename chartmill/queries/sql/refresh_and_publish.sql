-- uses: facts, market_cards, track_macro_genres
SELECT year, continent, coalesce(macro_genre, '(none)') AS macro_genre, count(*) AS n_facts,
       count(DISTINCT track_id) AS n_tracks, count(DISTINCT market) AS n_markets,
       sum(score)::BIGINT AS points
FROM facts
JOIN market_cards USING (market)
LEFT JOIN track_macro_genres USING (track_id)
GROUP BY ALL
