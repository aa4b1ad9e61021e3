-- uses: credited_artists
SELECT 'entry_rank' AS rule_name, concat_ws('|', track_id, market, snapshot_date) AS id
FROM clean_rows WHERE daily_rank IS NULL OR daily_rank NOT BETWEEN 1 AND 50
UNION SELECT 'entry_popularity', concat_ws('|', track_id, market, snapshot_date)
      FROM clean_rows WHERE popularity NOT BETWEEN 0 AND 100
UNION SELECT 'track_id_length', track_id FROM first_rows WHERE length(track_id) > 22
UNION SELECT 'track_name_length', track_id FROM first_rows WHERE length(name) > 500
UNION SELECT 'track_duration', track_id FROM first_rows WHERE coalesce(duration_ms, 0) <= 0
UNION SELECT 'track_key', track_id FROM first_rows WHERE key NOT BETWEEN 0 AND 11
UNION SELECT 'track_mode', track_id FROM first_rows WHERE mode NOT BETWEEN 0 AND 1
UNION SELECT 'track_time_signature', track_id FROM first_rows WHERE time_signature NOT BETWEEN 0 AND 7
UNION SELECT 'track_feature', track_id
      FROM (SELECT track_id, unnest([danceability, energy, valence, acousticness, speechiness,
                                     liveness, instrumentalness]) AS feature FROM first_rows)
      WHERE feature NOT BETWEEN 0 AND 1
UNION SELECT 'artist_name_length', name FROM credited_artists WHERE length(name) > 255
UNION SELECT 'album_name_length', album_name FROM clean_rows WHERE length(album_name) > 500
