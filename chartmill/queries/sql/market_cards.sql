-- uses: clean_rows
-- The market dimension without its surrogate key.
SELECT market, coalesce(m.country_name, market) AS country_name,
       coalesce(m.continent, 'Unknown') AS continent,
       subregion, language, income_group, population, gdp_per_capita,
       row_number() OVER (ORDER BY coalesce(m.country_name, market), market)::INT AS position
FROM (SELECT DISTINCT market FROM clean_rows) LEFT JOIN market_meta m ON country_code = market
