-- uses: facts
SELECT market, year, week,
       row_number() OVER (PARTITION BY market, year, week
                          ORDER BY max(50 * f.score + 50 * popularity) DESC NULLS LAST, title)::INT
           AS position,
       title, min(artist_names) AS artist_names, max(50 * f.score + 50 * popularity) AS score,
       min(daily_rank) AS best_rank, avg(popularity) AS avg_popularity
FROM facts f
GROUP BY market, year, week, title
QUALIFY position <= 10
