-- uses: build_dim_date, market_cards, banded_tracks, labelled_artists, dated_albums, artist_groups, build_fact_table
-- Every row of the star as text, under its natural key and without surrogate keys.
SELECT 'dim_date' AS table_name, snapshot_date::VARCHAR AS natural_key, to_json(d)::VARCHAR AS content
FROM build_dim_date d
UNION ALL SELECT 'dim_market', market, to_json(m)::VARCHAR
          FROM (SELECT * EXCLUDE (position) FROM market_cards) m
UNION ALL SELECT 'dim_genre', genre_name, macro_genre FROM genre_hierarchy
UNION ALL SELECT 'dim_track', track_id, to_json(t)::VARCHAR FROM banded_tracks t
UNION ALL SELECT 'dim_artist', artist_id, to_json(a)::VARCHAR FROM labelled_artists a
UNION ALL SELECT 'dim_album', album_id, to_json(a)::VARCHAR FROM dated_albums a
UNION ALL SELECT 'bridge_artist', json_array(members, artist_name)::VARCHAR, weight_factor::VARCHAR
          FROM artist_groups
UNION ALL SELECT 'fact_chart', json_array(f.track_id, f.market, f.date_key)::VARCHAR,
                 json_array(to_json(f), t.album_id, l.artist_names)::VARCHAR
          FROM build_fact_table f
          JOIN first_rows t ON t.track_id = f.track_id
          JOIN line_ups l ON l.track_id = f.track_id
