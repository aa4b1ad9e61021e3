-- uses: facts
SELECT track_id, title, artist_names, album AS album_name, album_release_date,
       year(album_release_date)::INT AS release_year, duration_ms, is_explicit,
       danceability, energy, valence,
       CASE WHEN energy > 0.7 THEN 'High' WHEN energy >= 0.3 THEN 'Medium'
            WHEN energy < 0.3 THEN 'Low' END AS energy_band,
       CASE WHEN valence > 0.7 THEN 'High' WHEN valence >= 0.3 THEN 'Medium'
            WHEN valence < 0.3 THEN 'Low' END AS mood_band,
       min(daily_rank) AS best_rank, max(n_days)::INT AS max_days_on_chart,
       count(DISTINCT market) AS n_markets
FROM (SELECT *, count(*) OVER (PARTITION BY track_id, market) AS n_days FROM facts)
GROUP BY ALL
