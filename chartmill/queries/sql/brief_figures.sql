-- uses: weekly_chart
-- The market briefs without their JSON.
SELECT market, year, week, count(*) AS n_titles,
       avg(coalesce(c.avg_valence, 0)) AS avg_valence, avg(coalesce(c.avg_energy, 0)) AS avg_energy,
       avg(coalesce(c.avg_valence, 0)) > 0.6 + 1e-12 AS is_upbeat,
       avg(coalesce(c.avg_energy, 0)) > 0.6 + 1e-12 AS is_energetic,
       min(title) FILTER (position = 1) AS first_title,
       min(title) FILTER (position = 2) AS second_title,
       min(title) FILTER (position = 3) AS third_title
FROM weekly_chart c
GROUP BY market, year, week
