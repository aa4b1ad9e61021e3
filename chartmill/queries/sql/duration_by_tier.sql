-- uses: facts
SELECT 'all_tracks' AS tier, count(*) AS n_members, avg(duration_ms) / 1000 AS avg_seconds
FROM first_rows
UNION ALL
SELECT 'rank_11_30', count(*), avg(duration_ms) / 1000 FROM facts WHERE daily_rank BETWEEN 11 AND 30
UNION ALL
SELECT 'rank_1_10', count(*), avg(duration_ms) / 1000 FROM facts WHERE daily_rank <= 10
