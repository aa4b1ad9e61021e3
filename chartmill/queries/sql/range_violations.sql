-- uses: clean_rows
SELECT rule_name, n_checked, n_violations
FROM (
    SELECT count(*) AS n_checked,
           count(*) FILTER (daily_rank NOT BETWEEN 1 AND 50) AS daily_rank,
           count(*) FILTER (popularity NOT BETWEEN 0 AND 100) AS popularity,
           count(*) FILTER (danceability NOT BETWEEN 0 AND 1) AS danceability,
           count(*) FILTER (energy NOT BETWEEN 0 AND 1) AS energy,
           count(*) FILTER (valence NOT BETWEEN 0 AND 1) AS valence,
           count(*) FILTER (acousticness NOT BETWEEN 0 AND 1) AS acousticness,
           count(*) FILTER (speechiness NOT BETWEEN 0 AND 1) AS speechiness,
           count(*) FILTER (liveness NOT BETWEEN 0 AND 1) AS liveness,
           count(*) FILTER (instrumentalness NOT BETWEEN 0 AND 1) AS instrumentalness,
           count(*) FILTER (key IS NULL OR key NOT BETWEEN 0 AND 11) AS key,
           count(*) FILTER (mode IS NULL OR mode NOT IN (0, 1)) AS mode,
           count(*) FILTER (duration_ms < 30000) AS duration_short,
           count(*) FILTER (duration_ms > 900000) AS duration_long
    FROM clean_rows
)
UNPIVOT (n_violations FOR rule_name IN (COLUMNS(* EXCLUDE (n_checked))))
