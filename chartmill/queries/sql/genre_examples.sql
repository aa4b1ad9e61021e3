-- uses: first_rows, classify_catalogue_tags
-- The rows that the genre model learns from, is tested on or labels.
SELECT track_id, nullif(genre, 'Other') AS label,
       CASE WHEN label IS NULL THEN 'unlabelled'
            WHEN md5(track_id)[1] IN ('0', '1', '2', '3') THEN 'test'
            ELSE 'train' END AS split
FROM first_rows LEFT JOIN classify_catalogue_tags USING (track_id)
WHERE danceability + energy + valence + acousticness + speechiness + liveness + instrumentalness
      + tempo + loudness + key + mode + time_signature IS NOT NULL
