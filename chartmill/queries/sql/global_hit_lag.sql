-- uses: debuts
SELECT market, count(*) AS shared_tracks, count(*) FILTER (days < 0) AS n_earlier,
       count(*) FILTER (days = 0) AS n_same_day, count(*) FILTER (days > 0) AS n_later,
       avg(days) AS avg_lag_days, median(days) AS median_lag_days
FROM (
    SELECT m.market, m.debut - g.debut AS days
    FROM debuts m JOIN debuts g USING (track_id)
    WHERE m.market <> 'GL' AND g.market = 'GL'
)
GROUP BY market
