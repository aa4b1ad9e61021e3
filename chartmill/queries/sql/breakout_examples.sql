-- uses: debuts
-- The debuts below the top ten, and whether each reached it within four weeks.
SELECT track_id, market, debut AS debut_date, daily_rank AS debut_rank,
       EXISTS (SELECT 1 FROM facts later
               WHERE later.track_id = f.track_id AND later.market = f.market
                 AND later.daily_rank <= 10 AND later.snapshot_date <= debut + 28) AS label,
       if(md5(track_id)[1] IN ('0', '1', '2', '3'), 'test', 'train') AS split
FROM facts f JOIN debuts USING (track_id, market)
WHERE snapshot_date = debut AND daily_rank > 10
