-- uses: credited_artists
SELECT (SELECT count(*) FROM chart_feed) AS n_raw,
       (SELECT count(*) FROM chart_feed) - (SELECT count(*) FROM complete_rows) AS n_incomplete,
       (SELECT count(*) FROM complete_rows) - count(*) AS n_superseded,
       count(*) AS n_kept,
       100 * count(*) / (SELECT nullif(count(*), 0) FROM chart_feed) AS kept_pct,
       count(*) FILTER (album_name IS NULL) AS n_album_defaulted,
       count(DISTINCT track_id) AS n_tracks,
       (SELECT count(*) FROM credited_artists) AS n_artists,
       count(DISTINCT album_id) AS n_albums,
       count(DISTINCT market) AS n_markets,
       count(DISTINCT snapshot_date) AS n_days
FROM clean_rows
