-- uses: facts
SELECT track_id, market, min(snapshot_date) AS debut FROM facts GROUP BY track_id, market
