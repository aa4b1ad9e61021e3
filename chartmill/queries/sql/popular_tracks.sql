-- uses: facts
SELECT row_number() OVER (
           ORDER BY popularity DESC, title, energy NULLS LAST, danceability NULLS LAST
       )::INT AS position,
       *, popularity >= 75 AS is_hit
FROM (SELECT DISTINCT title, energy, danceability, popularity FROM facts WHERE popularity IS NOT NULL)
QUALIFY position <= 400
