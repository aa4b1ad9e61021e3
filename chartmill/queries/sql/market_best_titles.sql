-- uses: facts
SELECT market,
       row_number() OVER (PARTITION BY market
                          ORDER BY min(daily_rank), title, valence NULLS LAST)::INT AS position,
       title, array_to_string(list_sort(list_distinct(flatten(list(members)))), ', ') AS artist_names,
       min(daily_rank) AS best_rank, valence
FROM facts
GROUP BY market, title, valence
QUALIFY position <= 5
