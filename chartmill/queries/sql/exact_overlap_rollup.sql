-- uses: entries, market_cards
-- What the overlap sketches estimate.
SELECT CASE WHEN market IS NOT NULL THEN 'market'
            WHEN continent IS NOT NULL THEN 'continent'
            ELSE 'world' END AS level,
       coalesce(market, continent, 'ALL') AS member, year, count(*) AS n_entries,
       count(DISTINCT track_id) AS total_tracks,
       100 * count(DISTINCT track_id) FILTER (is_hit) / count(DISTINCT track_id) AS overlap_pct
FROM (
    SELECT *, year(snapshot_date)::INT AS year,
           bool_or(market = 'GL') OVER (PARTITION BY track_id, year(snapshot_date)) AS is_hit
    FROM entries JOIN market_cards USING (market)
)
WHERE market <> 'GL'
GROUP BY GROUPING SETS ((market, year), (continent, year), (year))
