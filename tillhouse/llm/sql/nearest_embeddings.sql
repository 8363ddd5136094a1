-- For every fiftieth embedding, the five others with the greatest inner product after quantisation.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id, list_dot_product(queries.vector, vectors.vector)::BIGINT AS score
    FROM vectors AS queries
    JOIN vectors ON queries.vec_id <> vectors.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
