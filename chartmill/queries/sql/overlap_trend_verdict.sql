-- uses: overlap_trend
SELECT market, min(year) AS first_year, max(year) AS last_year,
       arg_min(overlap_pct, year) AS first_pct, arg_max(overlap_pct, year) AS last_pct,
       (last_pct::DECIMAL(4, 1) - first_pct::DECIMAL(4, 1))::DOUBLE AS delta_points,
       CASE WHEN delta_points >= 2 THEN 'convergence'
            WHEN delta_points <= -2 THEN 'divergence'
            ELSE 'stable' END AS verdict
FROM overlap_trend
GROUP BY market
