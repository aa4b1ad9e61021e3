-- uses: facts, track_macro_genres
SELECT market, year, macro_genre,
       row_number() OVER (PARTITION BY market, year, macro_genre
                          ORDER BY sum(score) DESC, title)::INT AS position,
       title, min(artist_names) AS artist_names, sum(score)::BIGINT AS points,
       min(daily_rank) AS peak_rank, count(DISTINCT snapshot_date)::INT AS days_on_chart,
       floor(10 * sum(popularity) / count(popularity) + 0.5) / 10 AS avg_popularity
FROM facts JOIN track_macro_genres USING (track_id)
GROUP BY market, year, macro_genre, title
QUALIFY position <= 10
