-- uses: facts, market_cards
WITH regions AS (
    SELECT market, 'continent' AS dimension, continent AS member FROM market_cards
    UNION ALL
    SELECT market, 'language', language FROM market_cards WHERE language <> 'N/A'
    UNION ALL
    SELECT market, 'income_group', income_group FROM market_cards WHERE income_group <> 'N/A'
)
SELECT dimension, member,
       row_number() OVER (PARTITION BY dimension
                          ORDER BY avg(valence) DESC NULLS LAST, member)::INT AS position,
       avg(valence) AS avg_valence, avg(energy) AS avg_energy, avg(danceability) AS avg_danceability
FROM facts JOIN regions USING (market)
GROUP BY dimension, member
QUALIFY dimension <> 'language' OR position <= 10
