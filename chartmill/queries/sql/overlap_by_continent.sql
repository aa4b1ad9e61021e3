-- uses: market_overlap
SELECT coalesce(continent, 'ALL') AS continent, count(*) AS n_markets,
       floor(sum(round(overlap_pct * 10)) / (10 * count(*)) + 0.5)::INT AS avg_overlap_pct
FROM market_overlap
GROUP BY ROLLUP (market_overlap.continent)
HAVING count(*) > 0
