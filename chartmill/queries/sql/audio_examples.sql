-- uses: first_rows
-- The rows that the audio model learns from, is tested on or fills in.
SELECT track_id,
       CASE WHEN danceability + energy + valence IS NULL THEN 'missing'
            WHEN md5(track_id)[1] IN ('0', '1', '2', '3') THEN 'test'
            ELSE 'train' END AS split,
       danceability, energy, valence
FROM first_rows
