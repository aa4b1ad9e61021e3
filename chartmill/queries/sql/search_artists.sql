-- uses: credited_artists
SELECT row_number() OVER (ORDER BY name)::INT AS position, name AS artist_name
FROM credited_artists
WHERE contains(lower(name), 'ka')
QUALIFY position <= 15
