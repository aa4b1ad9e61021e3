-- uses: genre_hierarchy
SELECT row_number() OVER (ORDER BY n_artists DESC, genre_name)::INT AS position,
       genre_name AS genre, n_artists
FROM genre_hierarchy
WHERE macro_genre <> 'Other' AND n_artists > 0
QUALIFY position <= 8
