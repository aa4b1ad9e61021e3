-- uses: sightings
SELECT m.market, m.snapshot_date, count(DISTINCT m.track_id) AS total_tracks,
       count(DISTINCT g.track_id) AS shared_tracks,
       floor(1000 * shared_tracks / total_tracks + 0.5) / 10 AS overlap_pct
FROM sightings m
LEFT JOIN sightings g
    ON g.market = 'GL' AND g.track_id = m.track_id AND g.snapshot_date = m.snapshot_date
WHERE m.market <> 'GL'
GROUP BY m.market, m.snapshot_date
