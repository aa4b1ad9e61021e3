-- Feed rows that say which track, by whom and when. No country means the global chart.
SELECT * EXCLUDE (country), coalesce(country, 'GL') AS market
FROM chart_feed
WHERE track_id IS NOT NULL AND name IS NOT NULL
  AND artists IS NOT NULL AND snapshot_date IS NOT NULL
