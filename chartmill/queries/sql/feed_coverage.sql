SELECT count(*) AS n_rows, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS n_days, count(DISTINCT country) AS n_countries,
       coalesce(string_agg(DISTINCT country, ', ' ORDER BY country), '') AS countries,
       count(*) FILTER (artists LIKE '%,%') AS n_multi_artist,
       100 * n_multi_artist / nullif(n_rows, 0) AS multi_artist_pct
FROM chart_feed
