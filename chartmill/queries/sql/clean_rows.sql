-- uses: complete_rows
-- The last version of each track, market and day.
SELECT *,
       coalesce(album_name, '[Unknown Album]') AS album,
       left(md5(album || '|' || coalesce(strftime(album_release_date, '%Y-%m-%d'), 'NaT')), 22)
           AS album_id
FROM complete_rows
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY track_id, market, snapshot_date)
