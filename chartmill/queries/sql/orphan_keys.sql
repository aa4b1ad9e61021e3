-- uses: ingest_feed_files, credited_artists
WITH children AS (
    SELECT 'delivery_track' AS relation, track_id AS key,
           track_id IN (SELECT track_id FROM clean_rows) AS has_parent, 1 AS child
    FROM ingest_feed_files
    UNION ALL
    SELECT 'delivery_market', coalesce(country, 'GL'),
           coalesce(country, 'GL') IN (SELECT market FROM clean_rows), 1
    FROM ingest_feed_files
    UNION ALL
    SELECT 'delivery_date', snapshot_date::TEXT,
           snapshot_date IN (SELECT snapshot_date FROM clean_rows), 1
    FROM ingest_feed_files
    UNION ALL
    SELECT 'entry_metadata', market, market IN (SELECT country_code FROM market_meta), 1
    FROM clean_rows
    UNION ALL
    SELECT 'log_artist', artist_id, artist_id IN (SELECT artist_id FROM credited_artists), 1
    FROM lookup_log
)
SELECT relation, count(child) AS n_rows, count(child) FILTER (has_parent IS NOT TRUE) AS n_orphans,
       count(DISTINCT key) FILTER (has_parent IS NOT TRUE) AS n_missing_keys
FROM (VALUES ('delivery_track'), ('delivery_market'), ('delivery_date'), ('entry_metadata'),
             ('log_artist')) relations(relation)
LEFT JOIN children USING (relation)
GROUP BY relation
