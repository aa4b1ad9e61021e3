-- uses: facts
SELECT market, year, week,
       row_number() OVER (PARTITION BY market, year, week
                          ORDER BY min(daily_rank), title)::INT AS position,
       title, array_to_string(list_sort(list_distinct(flatten(list(members)))), ', ') AS artist_names,
       min(daily_rank) AS best_rank, year || ', week ' || week AS period
FROM facts
GROUP BY market, year, week, title
QUALIFY position <= 5
