WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(asking.weights, other.weights), lambda pair: pair[1] * pair[2]
           )), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
