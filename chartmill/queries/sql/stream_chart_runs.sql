-- uses: sightings
SELECT track_id, market, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(DISTINCT snapshot_date)::INT AS n_days, min(daily_rank) AS best_rank
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY track_id, market ORDER BY snapshot_date)::INT AS nth
    FROM sightings
)
GROUP BY track_id, market, snapshot_date - nth
