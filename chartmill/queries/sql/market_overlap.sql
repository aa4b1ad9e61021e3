-- uses: facts, market_cards
SELECT *, row_number() OVER (ORDER BY overlap_pct, market)::INT AS position
FROM (
    SELECT market, country_name, continent, count(DISTINCT track_id) AS total_tracks,
           count(DISTINCT hits.track_id) AS shared_tracks,
           floor(1000 * shared_tracks / total_tracks + 0.5) / 10 AS overlap_pct
    FROM facts
    JOIN market_cards USING (market)
    LEFT JOIN (SELECT DISTINCT track_id FROM facts WHERE market = 'GL') hits USING (track_id)
    WHERE market <> 'GL'
    GROUP BY market, country_name, continent
)
