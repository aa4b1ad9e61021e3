-- uses: classify_catalogue_tags
SELECT own.row_seq, own.track_id, own.artist,
       if(own.track_id IS NULL, 'no_id', 'repeated_id') AS reason, own.genre,
       kept.row_seq AS kept_row_seq, kept.genre AS kept_genre
FROM catalogue_record_genres own
LEFT JOIN classify_catalogue_tags kept USING (track_id)
WHERE own.row_seq IS DISTINCT FROM kept.row_seq
