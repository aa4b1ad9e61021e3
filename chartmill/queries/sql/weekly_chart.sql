-- uses: facts
SELECT market, year, week,
       row_number() OVER (PARTITION BY market, year, week
                          ORDER BY sum(score) DESC, avg(popularity) DESC NULLS LAST, title)::INT
           AS position,
       title, min(artist_names) AS artist_names, sum(score)::BIGINT AS points,
       count(DISTINCT snapshot_date)::INT AS days_on_chart, min(running_peak) AS peak_rank,
       avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(valence) AS avg_valence
FROM facts
GROUP BY market, year, week, title
