-- uses: entries, credited_artists
SELECT 'calendar' AS table_name, count(DISTINCT snapshot_date) AS n_rows, 0::BIGINT AS n_quarantined
FROM clean_rows
UNION ALL SELECT 'markets', count(DISTINCT market), 0 FROM clean_rows
UNION ALL SELECT 'albums', count(DISTINCT album_id), 0 FROM clean_rows
UNION ALL SELECT 'tracks', count(DISTINCT track_id), 0 FROM clean_rows
UNION ALL SELECT 'artists', count(*), 0 FROM credited_artists
UNION ALL SELECT 'credits', count(*), 0 FROM extract_credits
UNION ALL SELECT 'entries', count(*), (SELECT count(*) FROM clean_rows) - count(*) FROM entries
