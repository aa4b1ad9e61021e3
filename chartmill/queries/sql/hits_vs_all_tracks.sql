-- uses: facts, extract_tracks
SELECT 'all_tracks' AS population, count(*) AS n_members, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(valence) AS avg_valence, avg(is_explicit::INT) AS explicit_share
FROM extract_tracks
UNION ALL
SELECT 'top_10', count(*), avg(danceability), avg(energy), avg(valence), avg(is_explicit::INT)
FROM facts
WHERE daily_rank <= 10
