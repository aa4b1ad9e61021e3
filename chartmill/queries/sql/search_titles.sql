-- uses: facts
SELECT row_number() OVER (ORDER BY max(n_days) DESC, title)::INT AS position, title,
       min(artist_names) AS artist_names, max(popularity) AS max_popularity,
       min(daily_rank) AS best_rank, max(n_days)::INT AS days_on_chart
FROM (SELECT *, count(*) OVER (PARTITION BY track_id, market) AS n_days FROM facts)
WHERE contains(lower(title), 'ka')
GROUP BY title
QUALIFY position <= 15
