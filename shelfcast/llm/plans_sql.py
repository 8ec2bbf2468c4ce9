"""DuckDB SQL equivalents of the `shelfcast.llm.plans` jobs that use no model or hash sampling."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE CASE WHEN one.vec_id <> other.vec_id AND len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) END >= 0.98),
reached(vec_id, least_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other_id, least_id FROM reached JOIN links USING (vec_id) WHERE least_id < other_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(least_id) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id"""
