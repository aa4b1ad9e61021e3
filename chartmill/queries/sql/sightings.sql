-- uses: complete_rows
-- Complete rows with a valid rank, superseded ones included.
SELECT track_id, market, snapshot_date, daily_rank
FROM complete_rows
WHERE daily_rank BETWEEN 1 AND 50
