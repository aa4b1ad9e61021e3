-- uses: entries, first_rows, line_ups
-- The entries of tracks that have artists, with the attributes of the track.
SELECT e.*, year(e.snapshot_date)::INT AS year, week(e.snapshot_date)::INT AS week,
       51 - e.daily_rank AS score,
       min(e.daily_rank) OVER (PARTITION BY e.track_id, e.market ORDER BY e.snapshot_date)
           AS running_peak,
       t.name AS title, l.artist_names, l.members, t.album, t.album_release_date, t.duration_ms,
       coalesce(t.is_explicit, true) AS is_explicit, t.danceability, t.energy, t.valence
FROM entries e
JOIN first_rows t USING (track_id)
JOIN line_ups l USING (track_id)
