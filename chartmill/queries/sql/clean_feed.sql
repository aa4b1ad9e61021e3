-- uses: clean_rows
SELECT track_id, market, snapshot_date, row_seq, daily_rank, daily_movement, weekly_movement,
       popularity, album_id,
       coalesce(duration_ms < 30000 OR duration_ms > 900000, false) AS duration_flag
FROM clean_rows
