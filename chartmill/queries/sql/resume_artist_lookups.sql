-- uses: credited_artists, classify_lookup_responses
SELECT artist_id, name,
       CASE WHEN ours = theirs THEN 1
            WHEN contains(ours, theirs) OR contains(theirs, ours) THEN 0.8
            ELSE 0 END::DOUBLE AS name_score,
       if(name_score > 0, genres_raw, NULL) AS genres_raw, if(name_score > 0, genre, NULL) AS genre
FROM (
    SELECT *, lower(name) AS ours,
           lower(regexp_replace(candidate_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
               AS theirs
    FROM credited_artists LEFT JOIN classify_lookup_responses USING (artist_id)
    WHERE artist_id NOT IN (SELECT artist_id FROM lookup_log)
)
