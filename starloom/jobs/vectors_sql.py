"""DuckDB SQL queries that reproduce the exact results of :mod:`starloom.jobs.vectors`."""

from starloom.jobs.common_sql import PRODUCT_VALUES, IS_VALID_EMBEDDING, VALUES

_VECTORS = f"(SELECT * FROM {VALUES} WHERE {IS_VALID_EMBEDDING})"

SEARCH_SCORES = f"""(
    SELECT search_id, v.attribute, value_id, value,
        round(list_cosine_similarity(s.embedding::DOUBLE[], v.embedding::DOUBLE[]), 6) AS score
    FROM (SELECT * FROM saved_searches WHERE {IS_VALID_EMBEDDING}) s
    JOIN {_VECTORS} v ON s.attribute IS NULL OR s.attribute = v.attribute)"""

ROUND_VECTOR = """
SELECT vec_id, position::INTEGER AS position,
    CASE WHEN abs(x) < 1e12 THEN printf('%.6f', x)::DECIMAL(18, 6) END AS component
FROM (SELECT vec_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS position FROM embeddings)"""

NEAREST_VALUES = f"""
SELECT search_id, (row_number() OVER best_first)::INTEGER AS rank, attribute, value_id, value, score AS similarity
FROM {SEARCH_SCORES}
WINDOW best_first AS (PARTITION BY search_id ORDER BY score DESC, attribute, value_id) QUALIFY rank <= 5"""

SEMANTIC_PRODUCT_SEARCH = f"""
WITH best AS (
    SELECT search_id, product_id, max(score) AS score,
        min({{'lack': -score, 'attribute': attribute, 'value_id': value_id}}) AS source
    FROM {SEARCH_SCORES} JOIN {PRODUCT_VALUES} USING (attribute, value_id) GROUP BY 1, 2)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY score DESC, product_id))::INTEGER AS rank,
    product_id, score, source.attribute, source.value_id
FROM best QUALIFY rank <= 10"""

PRODUCT_VECTORS = f"""
WITH components AS (
    SELECT product_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS position
    FROM {PRODUCT_VALUES} JOIN {_VECTORS} USING (attribute, value_id)),
means AS (SELECT product_id, position, count(*) AS n, avg(x) AS mean FROM components GROUP BY ALL)
SELECT id AS product_id, coalesce(n, 0) AS value_count, embedding
FROM stored_products
LEFT JOIN (SELECT product_id AS id, n, list(mean ORDER BY position) AS embedding FROM means GROUP BY ALL) USING (id)"""
