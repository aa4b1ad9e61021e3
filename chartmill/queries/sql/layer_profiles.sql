-- uses: facts, propagate_track_genres
WITH profiled(table_name, column_name, low, high) AS (
    VALUES ('track', 'danceability', 0, 1), ('track', 'energy', 0, 1), ('track', 'valence', 0, 1),
           ('track', 'duration_ms', 1000, 900000), ('track', 'genre', NULL, NULL),
           ('artist', 'genre', NULL, NULL), ('entry', 'daily_rank', 1, 200),
           ('entry', 'popularity', 0, 100), ('entry', 'daily_movement', NULL, NULL),
           ('entry', 'weekly_movement', NULL, NULL)
), cells AS (
    FROM (
        SELECT unnest(['source', 'warehouse']) AS layer, 'track' AS table_name,
               danceability::TEXT AS danceability, energy::TEXT AS energy, valence::TEXT AS valence,
               duration_ms::TEXT AS duration_ms, genre
        FROM first_rows JOIN propagate_track_genres USING (track_id)
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (danceability, energy, valence, duration_ms, genre))
    UNION ALL
    SELECT unnest(['source', 'warehouse']), 'artist', 'genre', genre FROM enrich_from_lookups
    UNION ALL
    SELECT layer, 'entry', column_name, v::TEXT
    FROM (SELECT 'source' AS layer, * FROM entries
          UNION ALL BY NAME SELECT 'warehouse' AS layer, * FROM facts)
    UNPIVOT INCLUDE NULLS (
        v FOR column_name IN (daily_rank, popularity, daily_movement, weekly_movement))
)
SELECT layer, table_name, column_name, count(cells.layer) AS n_rows, count(v) AS n_non_null,
       count(DISTINCT v) AS cardinality,
       coalesce(100 * n_non_null / nullif(n_rows, 0), 0) AS completeness_pct,
       100 * sum((try_cast(v AS DOUBLE) BETWEEN low AND high)::INT) / n_non_null AS in_range_pct
FROM (SELECT unnest(['source', 'warehouse']) AS layer, * FROM profiled)
LEFT JOIN cells USING (layer, table_name, column_name)
GROUP BY layer, table_name, column_name
