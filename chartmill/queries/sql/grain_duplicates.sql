-- uses: complete_rows
SELECT 'raw' AS stage, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS n_duplicates, count(*) FILTER (n > 1) AS n_repeated_keys
FROM (SELECT count(*) AS n FROM chart_feed GROUP BY track_id, country, snapshot_date)
UNION ALL
SELECT 'complete', coalesce(sum(n), 0)::BIGINT, count(*),
       coalesce(sum(n - 1), 0)::BIGINT, count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM complete_rows GROUP BY track_id, market, snapshot_date)
