-- uses: facts
-- The points that are clustered into taste regions.
SELECT market, avg(valence) AS avg_valence, avg(energy) AS avg_energy,
       avg(danceability) AS avg_danceability
FROM facts
WHERE market <> 'GL'
GROUP BY market
HAVING avg_valence + avg_energy + avg_danceability IS NOT NULL
