-- uses: build_fact_table
SELECT row_number() OVER (ORDER BY max(n_countries_charted) DESC, name)::INT AS position,
       name AS title,
       first(artist_names ORDER BY n_countries_charted DESC, track_id) AS artist_names,
       max(n_countries_charted)::BIGINT AS n_markets
FROM build_fact_table f JOIN first_rows USING (track_id) JOIN line_ups USING (track_id)
WHERE f.market = 'GL'
GROUP BY name
QUALIFY position <= 10
