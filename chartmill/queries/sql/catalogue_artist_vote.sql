-- uses: classify_catalogue_tags
SELECT artist, genre, count(*) AS n_votes, sum(count(*)) OVER (PARTITION BY artist)::BIGINT AS n_tracks
FROM classify_catalogue_tags
WHERE artist IS NOT NULL AND genre IS NOT NULL
GROUP BY artist, genre
QUALIFY row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, min(row_seq)) = 1
