-- uses: genre_share_by_continent
SELECT *
FROM (SELECT continent, macro_genre, share_pct FROM genre_share_by_continent)
PIVOT (max(share_pct) FOR macro_genre IN (
    'Hip-Hop/Rap' AS hip_hop_rap, 'Pop/R&B' AS pop_rnb, 'Rock/Metal' AS rock_metal,
    'Electronic/Dance' AS electronic_dance, 'Jazz/Blues' AS jazz_blues, 'Classical' AS classical,
    'Country/Folk' AS country_folk, 'Latin/World' AS latin_world))
