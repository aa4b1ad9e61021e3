-- uses: market_overlap
SELECT * FROM (
    SELECT 'local' AS side, position, market, country_name, overlap_pct FROM market_overlap
    UNION ALL
    SELECT 'global', (count(*) OVER () + 1 - position)::INT, market, country_name, overlap_pct
    FROM market_overlap
)
WHERE position <= 7
