-- uses: facts
WITH means AS (
    FROM (
        SELECT market, avg(valence) AS valence, avg(energy) AS energy,
               avg(danceability) AS danceability, avg(is_explicit::INT) AS explicit
        FROM facts
        GROUP BY market
    ) UNPIVOT INCLUDE NULLS (mean FOR metric IN (valence, energy, danceability, explicit))
)
SELECT m.market, m.metric, m.mean AS market_value, g.mean AS global_value
FROM means m LEFT JOIN means g ON g.metric = m.metric AND g.market = 'GL'
WHERE m.market <> 'GL'
