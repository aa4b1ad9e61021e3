-- uses: overlap_by_continent, overlap_trend_verdict, universal_hits, top_artist_genres
SELECT count(*) AS n_markets,
       (SELECT count(DISTINCT (year(snapshot_date), week(snapshot_date))) FROM clean_rows) AS n_weeks,
       arg_min(market, position) AS most_local_market,
       arg_min(overlap_pct, position) AS most_local_pct,
       arg_max(market, position) AS most_global_market,
       arg_max(overlap_pct, position) AS most_global_pct,
       (SELECT avg_overlap_pct FROM overlap_by_continent WHERE continent = 'ALL') AS avg_overlap_pct,
       (SELECT delta_points FROM overlap_trend_verdict WHERE market = 'ALL') AS delta_points,
       (SELECT verdict FROM overlap_trend_verdict WHERE market = 'ALL') AS verdict,
       (SELECT title FROM universal_hits WHERE position = 1) AS widest_hit,
       (SELECT genre FROM top_artist_genres WHERE position = 1) AS top_artist_genre
FROM market_overlap
