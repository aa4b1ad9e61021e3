-- uses: overlap_by_continent, track_macro_genres
WITH hits AS (
    SELECT market, title, coalesce(macro_genre, 'Other') AS macro_genre,
           min(artist_names) AS artist_names, count(*) AS presence
    FROM facts LEFT JOIN track_macro_genres USING (track_id)
    WHERE track_id NOT IN (SELECT track_id FROM facts WHERE market = 'GL')
    GROUP BY ALL
)
SELECT continent, avg_overlap_pct AS continent_overlap_pct, market, overlap_pct,
       row_number() OVER (PARTITION BY market ORDER BY presence DESC, title, macro_genre)::INT
           AS position,
       title, macro_genre, artist_names, presence
FROM hits
JOIN (SELECT market, continent, overlap_pct FROM market_overlap) USING (market)
JOIN overlap_by_continent USING (continent)
QUALIFY position <= 6
