-- uses: build_fact_table, delivered_rows
WITH merged AS (
    SELECT * FROM delivered_rows
    UNION ALL BY NAME
    SELECT * FROM clean_rows ANTI JOIN delivered_rows USING (track_id, market, snapshot_date)
), credited AS (
    SELECT track_id FROM merged
    GROUP BY track_id
    HAVING regexp_matches(
        replace(first(artists ORDER BY file_id NULLS FIRST, record_no, row_seq), ', ', ' '),
        '[^\s\v\x85\pZ]')
), valid AS (
    SELECT * FROM merged SEMI JOIN credited USING (track_id)
    WHERE daily_rank BETWEEN 1 AND 50 AND (popularity IS NULL OR popularity BETWEEN 0 AND 100)
), debuts AS (
    SELECT track_id, min(snapshot_date) AS debut FROM valid GROUP BY track_id, market
), rebuilt AS (
    SELECT *, strftime(snapshot_date, '%Y%m%d')::INT AS date_key,
           (count(*) OVER so_far)::INT AS days_on_chart, min(daily_rank) OVER so_far AS peak_rank,
           (SELECT count(*) FROM debuts d
            WHERE d.track_id = v.track_id AND d.debut <= v.snapshot_date)::INT AS n_countries_charted
    FROM valid v
    WINDOW so_far AS (PARTITION BY track_id, market ORDER BY snapshot_date)
)
SELECT track_id, market, date_key,
       CASE WHEN b.daily_rank IS NULL THEN 'inserted'
            WHEN a.daily_rank IS NULL THEN 'deleted'
            ELSE 'updated' END AS outcome,
       a.daily_rank, a.days_on_chart, a.peak_rank, a.n_countries_charted
FROM rebuilt a FULL JOIN build_fact_table b USING (track_id, market, date_key)
WHERE [a.daily_rank, a.popularity, a.daily_movement, a.weekly_movement,
       a.days_on_chart, a.peak_rank, a.n_countries_charted]
      IS DISTINCT FROM
      [b.daily_rank, b.popularity, b.daily_movement, b.weekly_movement,
       b.days_on_chart, b.peak_rank, b.n_countries_charted]
