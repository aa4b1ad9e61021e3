-- uses: facts, market_cards
SELECT *, row_number() OVER (PARTITION BY title ORDER BY country_name, market)::INT AS position
FROM (SELECT DISTINCT title, market, country_name FROM facts JOIN market_cards USING (market))
