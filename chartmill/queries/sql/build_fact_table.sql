-- uses: debuts
SELECT track_id, market, strftime(snapshot_date, '%Y%m%d')::INT AS date_key, year, daily_rank,
       popularity, daily_movement, weekly_movement, 1 AS chart_presence, score AS performance_score,
       count(*) OVER (PARTITION BY track_id, market ORDER BY snapshot_date)::INT AS days_on_chart,
       running_peak AS peak_rank,
       (SELECT count(*) FROM debuts d
        WHERE d.track_id = f.track_id AND d.debut <= f.snapshot_date)::INT AS n_countries_charted
FROM facts f
