-- uses: build_dim_date
SELECT year, week, count(*) AS n_days, row_number() OVER (ORDER BY year, week)::INT AS position
FROM build_dim_date
GROUP BY year, week
