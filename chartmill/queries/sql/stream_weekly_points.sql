-- uses: entries
SELECT market, date_trunc('week', snapshot_date)::DATE AS week_start, track_id,
       sum(51 - daily_rank)::BIGINT AS points, count(*)::INT AS days_on_chart,
       min(daily_rank) AS best_rank
FROM entries
GROUP BY ALL
