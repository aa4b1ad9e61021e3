-- uses: facts, market_cards, track_macro_genres
SELECT continent, macro_genre, count(*) AS n_facts,
       floor(1000 * count(*) / sum(count(*)) OVER (PARTITION BY continent) + 0.5) / 10 AS share_pct
FROM facts JOIN market_cards USING (market) JOIN track_macro_genres USING (track_id)
WHERE market <> 'GL' AND macro_genre <> 'Other'
GROUP BY continent, macro_genre
