-- uses: facts
SELECT country_code AS market, country_name, count(DISTINCT track_id) AS total_tracks,
       count(DISTINCT track_id) FILTER (track_id IN (SELECT track_id FROM facts WHERE market = 'GL'))
           AS shared_tracks,
       floor(1000 * shared_tracks / nullif(total_tracks, 0) + 0.5) / 10 AS overlap_pct
FROM market_meta LEFT JOIN facts ON facts.market = country_code
GROUP BY country_code, country_name
