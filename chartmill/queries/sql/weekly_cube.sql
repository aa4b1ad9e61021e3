-- uses: facts, market_cards
SELECT year, week, market, country_name, continent, track_id, title, count(*) AS total_presence,
       min(running_peak) AS min_peak_rank, avg(daily_rank) AS avg_rank,
       avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(valence) AS avg_valence
FROM facts JOIN market_cards USING (market)
GROUP BY ALL
