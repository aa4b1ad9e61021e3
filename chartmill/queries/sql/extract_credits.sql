-- uses: first_rows
SELECT track_id, left(md5(artist_name), 22) AS artist_id, artist_name,
       row_number() OVER (PARTITION BY track_id ORDER BY min(place))::INT AS credit_pos
FROM (
    SELECT track_id, place, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS artist_name
    FROM (
        SELECT track_id, unnest(string_split(artists, ', ')) AS piece,
               generate_subscripts(string_split(artists, ', '), 1) AS place
        FROM first_rows
    )
)
WHERE artist_name <> ''
GROUP BY track_id, artist_name
