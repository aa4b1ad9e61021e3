-- uses: facts, market_cards
SELECT market, track_id, country_name, count(*) AS total_presence, avg(daily_rank) AS avg_rank,
       avg(valence) AS avg_valence
FROM facts JOIN market_cards USING (market)
WHERE snapshot_date BETWEEN '2024-01-01' AND '2024-01-07'
   OR snapshot_date BETWEEN '2024-12-30' AND '2024-12-31'
GROUP BY ALL
