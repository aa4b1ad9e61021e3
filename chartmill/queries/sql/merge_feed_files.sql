-- uses: clean_rows, delivered_rows
SELECT track_id, market, snapshot_date, d.daily_rank, d.daily_movement, d.weekly_movement,
       d.popularity, if(c.row_seq IS NULL, 'inserted', 'updated') AS outcome, file_id
FROM delivered_rows d LEFT JOIN clean_rows c USING (track_id, market, snapshot_date)
UNION ALL
SELECT track_id, market, snapshot_date, daily_rank, daily_movement, weekly_movement,
       popularity, 'kept', NULL
FROM clean_rows ANTI JOIN delivered_rows USING (track_id, market, snapshot_date)
