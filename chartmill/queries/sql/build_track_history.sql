-- uses: clean_rows
WITH days AS (
    SELECT track_id, snapshot_date, name, artists, album_name, album_release_date, duration_ms,
           json_array(name, artists, album_name, album_release_date, duration_ms)::VARCHAR AS state
    FROM clean_rows
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY track_id, snapshot_date)
), changes AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY track_id ORDER BY snapshot_date)
), versions AS (
    SELECT track_id, (row_number() OVER by_date)::INT AS version_no, snapshot_date AS valid_from,
           lead(snapshot_date) OVER by_date AS valid_to,
           name, artists, album_name, album_release_date, duration_ms
    FROM changes
    WINDOW by_date AS (PARTITION BY track_id ORDER BY snapshot_date)
)
SELECT v.*, count(*) AS n_rows
FROM versions v
JOIN clean_rows r ON r.track_id = v.track_id AND r.snapshot_date >= valid_from
                 AND (valid_to IS NULL OR r.snapshot_date < valid_to)
GROUP BY ALL
