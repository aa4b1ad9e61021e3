-- uses: ingest_feed_files
-- The last complete delivered record for each track, market and day.
SELECT * EXCLUDE (country), coalesce(country, 'GL') AS market
FROM ingest_feed_files
WHERE track_id IS NOT NULL AND name IS NOT NULL
  AND artists IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id, market, snapshot_date
                           ORDER BY file_id DESC, record_no DESC) = 1
