-- uses: market_overlap, local_exclusives
WITH sides AS (
    SELECT market, total_tracks, shared_tracks, overlap_pct, coalesce(titles, '') AS local_hits
    FROM market_overlap
    LEFT JOIN (SELECT market, string_agg(title, '|' ORDER BY position) AS titles
               FROM local_exclusives GROUP BY market) USING (market)
), common AS (
    SELECT DISTINCT market, track_id,
           track_id NOT IN (SELECT track_id FROM facts WHERE market = 'GL') AS is_local
    FROM facts
    WHERE track_id IN (SELECT track_id FROM facts WHERE market = 'NA')
)
SELECT s.market, 'NA' AS compared_with, s.* EXCLUDE (market),
       coalesce(o.total_tracks, 0) AS other_total_tracks,
       coalesce(o.shared_tracks, 0) AS other_shared_tracks,
       o.overlap_pct AS other_overlap_pct, coalesce(o.local_hits, '') AS other_local_hits,
       (SELECT count(*) FROM common c WHERE c.market = s.market) AS common_tracks,
       (SELECT count(*) FROM common c WHERE c.market = s.market AND is_local) AS common_local_tracks
FROM sides s LEFT JOIN sides o ON o.market = 'NA'
WHERE s.market <> 'NA'
