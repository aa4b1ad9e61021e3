-- uses: facts
SELECT year, row_number() OVER (PARTITION BY year ORDER BY sum(score) DESC, title)::INT AS position,
       title, min(artist_names) AS artist_names, sum(score)::BIGINT AS points,
       min(daily_rank) AS peak_rank, count(DISTINCT market) AS n_markets,
       floor(10 * sum(popularity) / count(popularity) + 0.5) / 10 AS avg_popularity
FROM facts
GROUP BY year, title
QUALIFY position <= 10
