-- uses: build_warehouse, market_cards, banded_tracks, labelled_artists, dated_albums
-- A sound build breaks only the rules that the data itself can break.
WITH rules AS (
    SELECT table_name, 'key' AS rule_name, 0::BIGINT AS n_violations FROM build_warehouse
    UNION ALL SELECT unnest(['fact_chart', 'bridge_artist', 'dim_track', 'dim_artist']), 'link', 0
    UNION ALL SELECT unnest(['fact_chart', 'dim_date']), 'domain', 0
    UNION ALL SELECT 'dim_track', 'domain', count(*) FROM banded_tracks
              WHERE coalesce(duration_ms, 0) <= 0
    UNION ALL SELECT 'bridge_artist', 'domain', count(*)
              FROM (SELECT DISTINCT artist_names, unnest(members) FROM line_ups
                    WHERE weight_factor = 0)
    UNION ALL SELECT 'dim_genre', 'length', count(*) FROM genre_hierarchy
              WHERE length(genre_name) > 100 OR length(macro_genre) > 50
    UNION ALL SELECT 'dim_market', 'length', count(*) FROM market_cards
              WHERE length(country_name) > 100 OR length(subregion) > 100 OR length(continent) > 50
                 OR length(language) > 50 OR length(income_group) > 30
    UNION ALL SELECT 'dim_track', 'length', count(*) FROM banded_tracks
              WHERE length(track_id) > 22 OR length(name) > 500
    UNION ALL SELECT 'dim_artist', 'length', count(*) FROM labelled_artists
              WHERE length(name) > 255 OR length(genre_raw) > 500
    UNION ALL SELECT 'dim_album', 'length', count(*) FROM dated_albums WHERE length(name) > 500
)
SELECT table_name, rule_name, n_rows, n_violations FROM rules JOIN build_warehouse USING (table_name)
