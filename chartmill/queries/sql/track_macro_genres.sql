-- uses: genre_hierarchy
SELECT track_id, macro_genre FROM propagate_track_genres JOIN genre_hierarchy ON genre = genre_name
