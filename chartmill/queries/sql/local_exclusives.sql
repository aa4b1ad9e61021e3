-- uses: facts
SELECT market, row_number() OVER (PARTITION BY market ORDER BY count(*) DESC, title)::INT AS position,
       title, min(artist_names) AS artist_names, count(*) AS presence
FROM facts
WHERE track_id NOT IN (SELECT track_id FROM facts WHERE market = 'GL')
GROUP BY market, title
QUALIFY position <= 5
