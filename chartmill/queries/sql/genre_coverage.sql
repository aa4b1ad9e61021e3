-- uses: propagate_track_genres
WITH members AS (
    SELECT 'catalogue' AS population, genre AS label FROM classify_catalogue_tags
    UNION ALL SELECT 'artist', genre FROM enrich_from_lookups
    UNION ALL SELECT 'track', genre FROM propagate_track_genres
)
SELECT population, coalesce(label, '(none)') AS genre, count(*) AS n_members,
       100 * count(*) / sum(count(*)) OVER whole AS share_pct,
       100 * sum(count(label)) OVER whole / sum(count(*)) OVER whole AS coverage_pct,
       row_number() OVER (whole ORDER BY count(*) DESC, coalesce(label, '(none)'))::INT AS position
FROM members
GROUP BY population, label
WINDOW whole AS (PARTITION BY population)
