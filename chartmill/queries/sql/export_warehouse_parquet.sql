-- uses: facts, market_cards, propagate_track_genres
SELECT track_id, market, snapshot_date, week, daily_rank, title, artist_names,
       album AS album_name, genre, country_name, continent
FROM facts
JOIN market_cards USING (market)
JOIN propagate_track_genres USING (track_id)
