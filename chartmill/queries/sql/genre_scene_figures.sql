-- uses: weekly_genre_chart
-- The genre scenes beside the global ones, without their commentary.
WITH lines AS (
    SELECT *
    FROM weekly_genre_chart
    JOIN (SELECT market, year, week, macro_genre, title,
                 coalesce(avg(valence), 0) AS valence, coalesce(avg(energy), 0) AS energy
          FROM facts JOIN track_macro_genres USING (track_id)
          GROUP BY ALL) USING (market, year, week, macro_genre, title)
    LEFT JOIN (SELECT year, week, macro_genre, title, true AS is_common
               FROM weekly_genre_chart WHERE market = 'GL') USING (year, week, macro_genre, title)
), scenes AS (
    SELECT market, year, week, macro_genre, 'GL' AS compared_with, count(*) AS n_titles,
           avg(valence) AS avg_valence, avg(energy) AS avg_energy,
           min(title) FILTER (position = 1) AS first_title,
           min(title) FILTER (position = 2) AS second_title,
           min(title) FILTER (position = 3) AS third_title,
           count(is_common) AS common_titles
    FROM lines
    GROUP BY market, year, week, macro_genre
)
SELECT s.* EXCLUDE (common_titles), coalesce(o.n_titles, 0) AS other_n_titles,
       coalesce(o.avg_valence, 0) AS other_avg_valence,
       coalesce(o.avg_energy, 0) AS other_avg_energy, s.common_titles
FROM scenes s LEFT JOIN (FROM scenes WHERE market = 'GL') o USING (year, week, macro_genre)
WHERE s.market <> 'GL'
