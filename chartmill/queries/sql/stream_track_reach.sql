-- uses: sightings
SELECT track_id, count(DISTINCT market) AS n_markets,
       count(DISTINCT (market, snapshot_date)) AS n_market_days, min(daily_rank) AS peak_rank,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       first(market ORDER BY snapshot_date, market) AS first_market,
       min(snapshot_date) FILTER (market = 'GL') AS global_debut
FROM sightings
GROUP BY track_id
