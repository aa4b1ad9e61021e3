-- uses: clean_rows
-- Clean rows with a valid rank and no invalid popularity.
SELECT track_id, market, snapshot_date, daily_rank, daily_movement, weekly_movement, popularity
FROM clean_rows
WHERE daily_rank BETWEEN 1 AND 50 AND (popularity IS NULL OR popularity BETWEEN 0 AND 100)
