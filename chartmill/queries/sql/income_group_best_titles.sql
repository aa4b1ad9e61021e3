-- uses: facts
SELECT income_group, year, week,
       row_number() OVER (PARTITION BY income_group, year, week
                          ORDER BY min(daily_rank), title)::INT AS position,
       title, array_to_string(list_sort(list_distinct(flatten(list(members)))), ', ') AS artist_names,
       min(daily_rank) AS best_rank
FROM facts JOIN market_meta ON country_code = market
WHERE income_group IS NOT NULL
GROUP BY income_group, year, week, title
QUALIFY position <= 5
