-- uses: clean_rows
-- The album dimension without its surrogate key.
SELECT DISTINCT album_id, album AS name, album_release_date AS release_date,
       year(album_release_date)::INT AS release_year,
       (year(album_release_date) // 10 * 10) || 's' AS release_decade
FROM clean_rows
