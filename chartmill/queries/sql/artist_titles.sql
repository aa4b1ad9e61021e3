-- uses: facts
SELECT lower(artist_name) AS artist, title,
       row_number() OVER (PARTITION BY lower(artist_name)
                          ORDER BY count(DISTINCT snapshot_date) DESC, title)::INT AS position,
       min(artist_names) AS artist_names, min(daily_rank) AS best_rank,
       count(DISTINCT snapshot_date)::INT AS days_on_chart, max(popularity) AS max_popularity
FROM facts JOIN extract_credits USING (track_id)
GROUP BY lower(artist_name), title
