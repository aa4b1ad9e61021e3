-- uses: catalogue_record_genres
SELECT *
FROM catalogue_record_genres
WHERE track_id IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY track_id)
