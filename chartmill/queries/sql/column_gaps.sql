-- The nulls in each column of the raw feed.
SELECT column_name, n_rows, n_rows - n_values AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct,
       CASE WHEN n_null = 0 THEN NULL
            WHEN column_name IN ('danceability', 'energy', 'valence', 'acousticness', 'speechiness',
                                 'liveness', 'instrumentalness', 'tempo', 'loudness', 'key', 'mode',
                                 'time_signature') THEN 'MAR'
            WHEN column_name IN ('daily_movement', 'weekly_movement') THEN 'MNAR'
            ELSE 'review' END AS missing_class
FROM (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_seq))) FROM chart_feed)
UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
