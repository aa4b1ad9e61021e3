-- uses: facts
SELECT coalesce(market, 'ALL') AS market, year, count(DISTINCT track_id) AS total_tracks,
       count(DISTINCT hits.track_id) AS shared_tracks,
       floor(1000 * shared_tracks / total_tracks + 0.5) / 10 AS overlap_pct
FROM facts
LEFT JOIN (SELECT DISTINCT track_id, year FROM facts WHERE market = 'GL') hits USING (track_id, year)
WHERE facts.market <> 'GL'
GROUP BY GROUPING SETS ((facts.market, year), (year))
