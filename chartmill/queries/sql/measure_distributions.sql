WITH measured AS (
    SELECT 'daily_rank' AS column_name, daily_rank AS v FROM chart_feed
    UNION ALL SELECT 'popularity', popularity FROM chart_feed
)
SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value, count(*) FILTER (v < low OR v > high) AS n_out_of_range
FROM (VALUES ('daily_rank', 1, 50), ('popularity', 0, 100)) bounds(column_name, low, high)
LEFT JOIN measured USING (column_name)
GROUP BY column_name
