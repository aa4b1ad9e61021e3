-- uses: first_rows, credited_artists
WITH names AS (
    SELECT 'title_index' AS index_name, track_id AS id, lower(name) AS text FROM first_rows
    UNION ALL SELECT 'artist_index', artist_id, lower(name) FROM credited_artists
)
SELECT index_name, substr(text, place, 3) AS gram, count(DISTINCT id) AS n_names
FROM (SELECT *, unnest(range(1, length(text))) AS place FROM names)
GROUP BY ALL
