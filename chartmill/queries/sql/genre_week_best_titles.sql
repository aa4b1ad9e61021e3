-- uses: facts, track_macro_genres
SELECT market, year, week,
       row_number() OVER (PARTITION BY market, year, week
                          ORDER BY min(daily_rank), title, macro_genre)::INT AS position,
       title, macro_genre,
       array_to_string(list_sort(list_distinct(flatten(list(members)))), ', ') AS artist_names,
       min(daily_rank) AS best_rank
FROM facts JOIN track_macro_genres USING (track_id)
WHERE macro_genre LIKE '%Hip-Hop%'
GROUP BY market, year, week, title, macro_genre
QUALIFY position <= 5
