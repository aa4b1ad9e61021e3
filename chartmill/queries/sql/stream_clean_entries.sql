-- uses: clean_rows
SELECT track_id, market, snapshot_date, row_seq, daily_rank, daily_movement, weekly_movement,
       popularity, n_versions
FROM clean_rows
JOIN (SELECT track_id, market, snapshot_date, count(*) AS n_versions FROM complete_rows GROUP BY ALL)
    USING (track_id, market, snapshot_date)
