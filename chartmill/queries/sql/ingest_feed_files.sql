-- uses: delivered_records
WITH texts AS (
    SELECT r.file_id, r.record_no,
           map(h.fields, [CASE WHEN f NOT IN ('', 'NaN', 'nan', 'NULL', 'null', 'None') THEN f END
                          FOR f IN r.fields]) AS t,
           map(h.fields, [try_cast(regexp_extract(f, '^([+-]?\d+)(\.0+)?$', 1) AS INT)
                          FOR f IN r.fields]) AS i
    FROM delivered_records r
    JOIN delivered_records h ON h.file_id = r.file_id AND h.record_no = 0
    WHERE r.record_no > 0 AND len(r.fields) = len(h.fields)
)
SELECT file_id, record_no, t['track_id'] AS track_id, t['name'] AS name, t['artists'] AS artists,
       t['country'] AS country, try_cast(t['snapshot_date'] AS DATE) AS snapshot_date,
       i['daily_rank'] AS daily_rank, i['daily_movement'] AS daily_movement,
       i['weekly_movement'] AS weekly_movement, i['popularity'] AS popularity,
       CASE lower(t['is_explicit']) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_explicit,
       i['duration_ms'] AS duration_ms, t['album_name'] AS album_name,
       try_cast(t['album_release_date'] AS DATE) AS album_release_date,
       try_cast(t['danceability'] AS DECIMAL(4, 3)) AS danceability,
       try_cast(t['energy'] AS DECIMAL(4, 3)) AS energy,
       try_cast(t['valence'] AS DECIMAL(4, 3)) AS valence,
       try_cast(t['acousticness'] AS DECIMAL(4, 3)) AS acousticness,
       try_cast(t['speechiness'] AS DECIMAL(4, 3)) AS speechiness,
       try_cast(t['liveness'] AS DECIMAL(4, 3)) AS liveness,
       try_cast(t['instrumentalness'] AS DECIMAL(4, 3)) AS instrumentalness,
       try_cast(t['tempo'] AS DECIMAL(6, 3)) AS tempo,
       try_cast(t['loudness'] AS DECIMAL(6, 3)) AS loudness,
       i['key'] AS key, i['mode'] AS mode, i['time_signature'] AS time_signature
FROM texts
