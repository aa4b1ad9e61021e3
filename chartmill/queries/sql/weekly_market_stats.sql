-- uses: facts, market_cards
SELECT year, week, country_name, count(*) AS n_facts, avg(daily_rank) AS avg_rank,
       avg(valence) AS avg_valence
FROM facts JOIN market_cards USING (market)
GROUP BY year, week, country_name
