WITH years AS (
    SELECT year(snapshot_date)::INT AS year, count(*) AS n_rows, count(danceability) AS n_with_audio,
           100 * count(danceability) / count(*) AS coverage_pct
    FROM chart_feed
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT min(year) - 1 FROM years WHERE coverage_pct < 50) AS suggested_last_year FROM years
