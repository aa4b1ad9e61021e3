-- The standard genre of every catalogue record, whether or not the record is kept.
WITH lines AS (
    SELECT *, lower(regexp_replace(genre, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS named
    FROM tag_catalogue
), pieces AS (
    SELECT row_seq, unnest(regexp_split_to_array(lower(tags), '[,;]')) AS tag,
           generate_subscripts(regexp_split_to_array(tags, '[,;]'), 1) AS place
    FROM lines
), by_name AS (
    SELECT row_seq, arg_min(label, rule_id) AS direct
    FROM lines JOIN genre_rules ON rule_set = 'direct' AND keyword = named
    GROUP BY row_seq
), by_tag AS (
    SELECT row_seq, first(label ORDER BY place, rule_id) AS tagged
    FROM pieces JOIN genre_rules ON rule_set = 'tag' AND contains(
        replace(regexp_replace(tag, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ' ', '_'), keyword)
    GROUP BY row_seq
)
SELECT track_id, row_seq, artist,
       coalesce(direct, tagged, if(regexp_matches(tags, '[^\s\v\x85\pZ]'), 'Other', NULL)) AS genre,
       CASE WHEN direct IS NOT NULL THEN 'direct'
            WHEN regexp_matches(tags, '[^\s\v\x85\pZ]') THEN 'tags' END AS source
FROM lines LEFT JOIN by_name USING (row_seq) LEFT JOIN by_tag USING (row_seq)
