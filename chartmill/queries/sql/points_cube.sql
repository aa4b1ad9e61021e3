-- uses: facts, market_cards, build_dim_date
SELECT coalesce(place, 'ALL') AS continent, coalesce(f.season, 'ALL') AS season,
       coalesce(mood, 'ALL') AS mood_band, coalesce(era, 'ALL') AS release_decade,
       count(*) AS n_facts, sum(score)::BIGINT AS points, count(DISTINCT track_id) AS n_tracks
FROM (
    SELECT track_id, score, continent AS place, season,
           CASE WHEN valence IS NULL THEN 'Unknown' WHEN valence > 0.7 THEN 'High'
                WHEN valence < 0.3 THEN 'Low' ELSE 'Medium' END AS mood,
           coalesce((year(album_release_date) // 10 * 10) || 's', 'Unknown') AS era
    FROM facts JOIN market_cards USING (market) JOIN build_dim_date USING (snapshot_date)
    WHERE market <> 'GL'
) f
GROUP BY CUBE (place, f.season, mood, era)
HAVING count(*) > 0
