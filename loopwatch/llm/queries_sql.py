"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           CAST(list_dot_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
