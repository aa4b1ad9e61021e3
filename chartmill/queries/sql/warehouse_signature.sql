-- uses: facts
SELECT *,
       md5(concat_ws('|', n_facts, coalesce(sum_rank::TEXT, 'None'),
                     coalesce(sum_score::TEXT, 'None'))) AS load_signature,
       md5(concat_ws('|', n_facts, coalesce(sum_rank::TEXT, 'None'),
                     coalesce(sum_popularity::TEXT, 'None'))) AS status_signature
FROM (
    SELECT count(*) AS n_facts, sum(daily_rank)::BIGINT AS sum_rank,
           sum(score)::BIGINT AS sum_score, sum(popularity)::BIGINT AS sum_popularity
    FROM facts
)
