-- uses: entries
WITH due AS (
    SELECT market, snapshot_date
    FROM (SELECT market, min(snapshot_date) AS since, max(snapshot_date) AS until
          FROM clean_rows GROUP BY market)
    JOIN (SELECT DISTINCT snapshot_date FROM clean_rows) ON snapshot_date BETWEEN since AND until
), judged AS (
    SELECT e.*, count(*) OVER (PARTITION BY e.market, e.snapshot_date, e.daily_rank) AS n_holders,
           d.daily_rank - e.daily_rank AS daily_climb, w.daily_rank - e.daily_rank AS weekly_climb
    FROM entries e
    LEFT JOIN entries d ON d.track_id = e.track_id AND d.market = e.market
                       AND d.snapshot_date = e.snapshot_date - 1
    LEFT JOIN entries w ON w.track_id = e.track_id AND w.market = e.market
                       AND w.snapshot_date = e.snapshot_date - 7
)
SELECT market, snapshot_date,
       CASE WHEN count(daily_rank) = 0 THEN 'missing'
            WHEN count(daily_rank) = 50 AND count(DISTINCT daily_rank) = 50 THEN 'complete'
            ELSE 'faulty' END AS status,
       count(daily_rank) AS n_entries,
       (50 - count(DISTINCT daily_rank))::INT AS n_missing_ranks,
       (count(DISTINCT daily_rank) FILTER (n_holders > 1))::INT AS n_doubled_ranks,
       count(daily_climb) FILTER (daily_climb IS DISTINCT FROM daily_movement) AS n_daily_mismatches,
       count(weekly_climb) FILTER (weekly_climb IS DISTINCT FROM weekly_movement)
           AS n_weekly_mismatches
FROM due LEFT JOIN judged USING (market, snapshot_date)
GROUP BY market, snapshot_date
