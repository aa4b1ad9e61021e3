-- uses: search_titles, title_markets, rank_history, track_detail
WITH chosen AS (
    SELECT title FROM search_titles WHERE position = 1
), curves AS (
    SELECT market, string_agg(snapshot_date || ':' || best_rank, '|' ORDER BY snapshot_date) AS curve
    FROM rank_history JOIN chosen USING (title)
    WHERE year = 2024
    GROUP BY market
), card AS (
    SELECT track_detail.* FROM track_detail JOIN chosen USING (title) ORDER BY track_id LIMIT 1
)
SELECT title, market, country_name, position,
       position = coalesce(max(position) FILTER (market = 'NA') OVER (), 1) AS is_shown,
       coalesce(curve, '') AS local_history,
       coalesce((SELECT curve FROM curves WHERE market = 'GL'), '') AS global_history,
       card.* EXCLUDE (title)
FROM title_markets JOIN card USING (title) LEFT JOIN curves USING (market)
