-- uses: ingest_feed_files
WITH extended AS (
    FROM chart_feed
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(row_seq), 0) FROM chart_feed)
               + row_number() OVER (ORDER BY file_id, record_no) AS row_seq,
           * EXCLUDE (file_id, record_no)
    FROM ingest_feed_files
), earlier AS (
    {{star_rows}}
), later AS (
    WITH chart_feed AS (FROM extended) FROM ({{star_rows}})
), pairs AS (
    SELECT table_name, earlier.content AS was, later.content AS is_now
    FROM earlier FULL JOIN later USING (table_name, natural_key)
)
SELECT table_name, count(is_now) FILTER (was IS NULL) AS n_added,
       count(was) FILTER (is_now IS NULL) AS n_removed,
       count(*) FILTER (was != is_now) AS n_changed, count(*) FILTER (was = is_now) AS n_unchanged
FROM (SELECT unnest(['dim_date', 'dim_market', 'dim_genre', 'dim_track', 'dim_artist', 'dim_album',
                     'bridge_artist', 'fact_chart']) AS table_name)
LEFT JOIN pairs USING (table_name)
GROUP BY table_name
