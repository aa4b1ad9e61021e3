-- uses: facts, track_macro_genres
SELECT market, year, week, macro_genre,
       row_number() OVER (PARTITION BY market, year, week, macro_genre
                          ORDER BY sum(score) DESC, avg(popularity) DESC NULLS LAST, title)::INT
           AS position,
       title, min(artist_names) AS artist_names, sum(score)::BIGINT AS points,
       count(DISTINCT snapshot_date)::INT AS days_on_chart, avg(popularity) AS avg_popularity
FROM facts JOIN track_macro_genres USING (track_id)
GROUP BY market, year, week, macro_genre, title
