WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT asking.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY asking.vec_id
           ORDER BY list_dot_product(asking.vector, found.vector) DESC, found.vec_id)::INT AS rank,
       found.vec_id, list_dot_product(asking.vector, found.vector)::BIGINT AS score
FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
WHERE asking.vec_id % 20 = 0
QUALIFY rank <= 20
