-- uses: facts, genre_hierarchy
SELECT 'fact_chart' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM entries) - count(*) AS n_skipped
FROM facts
UNION ALL SELECT 'dim_date', count(DISTINCT snapshot_date), 0 FROM clean_rows
UNION ALL SELECT 'dim_market', count(DISTINCT market), 0 FROM clean_rows
UNION ALL SELECT 'dim_track', count(DISTINCT track_id), 0 FROM clean_rows
UNION ALL SELECT 'dim_album', count(DISTINCT album_id), 0 FROM clean_rows
UNION ALL SELECT 'dim_artist', count(*), 0 FROM credited_artists
UNION ALL SELECT 'dim_genre', count(*), 0 FROM genre_hierarchy
UNION ALL SELECT 'bridge_artist', count(*), 0
          FROM (SELECT DISTINCT artist_names, unnest(members) FROM line_ups)
