"""DuckDB SQL queries that reproduce the exact results of :mod:`starloom.jobs.shop`."""

from starloom.jobs.common_sql import ATTRIBUTES, PRODUCT_VALUES, KEY

_PRODUCT_COUNT = "(SELECT count(*) FROM stored_products)"

_ARRAYS = (
    f"coalesce(list_sort(list(DISTINCT value) FILTER (attribute = '{name}' AND value IS NOT NULL)), []) AS \"{name}\""
    for name in ATTRIBUTES
)

DENORMALIZE_PRODUCTS = f"""
SELECT id AS product_id, {KEY} AS product_key, product_name, {", ".join(_ARRAYS)}
FROM stored_products LEFT JOIN {PRODUCT_VALUES} h ON id = h.product_id GROUP BY 1, 2, 3"""

FACET_COUNTS = f"""
SELECT attribute, value_id, value, count(*) AS products, count(*) / {_PRODUCT_COUNT} AS share,
    rank() OVER (PARTITION BY attribute ORDER BY count(*) DESC) AS rank
FROM {PRODUCT_VALUES} GROUP BY 1, 2, 3"""

FACETED_SEARCH = f"""
WITH conditions AS (SELECT DISTINCT * FROM saved_filters WHERE attribute IS NOT NULL AND value IS NOT NULL)
SELECT filter_id, product_id, count(DISTINCT (attribute, value)) AS conditions_met
FROM conditions JOIN {PRODUCT_VALUES} USING (attribute, value)
JOIN (SELECT filter_id, count(DISTINCT attribute) AS named FROM conditions GROUP BY 1) USING (filter_id)
GROUP BY filter_id, product_id, named HAVING count(DISTINCT attribute) = named"""

VALUE_COOCCURRENCE = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY attribute, value_id) AS holders FROM {PRODUCT_VALUES})
SELECT a.attribute AS attribute_a, a.value_id AS value_id_a, b.attribute AS attribute_b, b.value_id AS value_id_b,
    count(*) AS products, count(*) * {_PRODUCT_COUNT} / a.holders / b.holders AS lift
FROM held a JOIN held b USING (product_id) WHERE (a.attribute, a.value_id) < (b.attribute, b.value_id)
GROUP BY 1, 2, 3, 4, a.holders, b.holders HAVING count(*) >= 5"""

EXACT_SIMILAR_PRODUCTS = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM {PRODUCT_VALUES}),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM held a JOIN held b USING (attribute, value_id) WHERE a.product_id <> b.product_id
    GROUP BY 1, 2, a.size, b.size)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id))::INTEGER AS rank,
    other_id, similarity
FROM pairs WHERE similarity >= 0.7 QUALIFY rank <= 5"""
