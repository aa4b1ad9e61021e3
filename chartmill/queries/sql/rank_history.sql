-- uses: facts
SELECT title, market, snapshot_date, year, min(daily_rank) AS best_rank,
       min(if(market = 'GL', min(daily_rank), NULL)) OVER (PARTITION BY title, snapshot_date)
           AS global_rank
FROM facts
GROUP BY title, market, snapshot_date, year
