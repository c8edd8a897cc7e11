"""DuckDB SQL queries that reproduce the results of :mod:`starloom.jobs.upkeep`."""

from starloom.jobs import common_sql as sql
from starloom.jobs.common_sql import (
    ATTRIBUTES,
    FOREIGN_KEYS,
    PRODUCT_VALUES,
    KEY,
    FK_ATTRIBUTES,
    VALUES,
)

LOAD_COUNTS = f"""
SELECT 'product_data' AS table_name, count(*) AS row_count, max(id) AS max_id FROM stored_products
UNION ALL SELECT 'sizes', count(*), max(id) FROM stored_sizes
UNION ALL SELECT attribute, count(id), max(id)
FROM {sql.inline_table(ATTRIBUTES, "attribute")} LEFT JOIN stored_values USING (attribute) GROUP BY 1
UNION ALL SELECT {sql.BRIDGE_TABLE_NAME}, count(*), NULL FROM stored_links
WHERE attribute IN ({sql.string_literals(ATTRIBUTES)}) GROUP BY 1"""

CHECK_CONSTRAINTS = f"""
WITH known AS (SELECT attribute, id AS value_id, true AS found FROM stored_values)
SELECT attribute AS table_name, unnest(['primary_key', 'unique_value', 'vector_length']) AS constraint_name,
    unnest([count(id) - count(DISTINCT id), count(value) - count(DISTINCT value),
        count(*) FILTER (len(embedding) <> 384)]) AS violations
FROM {sql.inline_table(ATTRIBUTES, "attribute")} LEFT JOIN stored_values USING (attribute) GROUP BY attribute
UNION ALL SELECT 'sizes', unnest(['primary_key', 'unique_value']),
    unnest([count(*) - count(DISTINCT id), count(value) - count(DISTINCT value)]) FROM stored_sizes
UNION ALL SELECT 'product_data', 'primary_key', count(*) - count(DISTINCT id) FROM stored_products
UNION ALL SELECT 'product_data', attribute || '_id', count(value_id) - count(found)
FROM {sql.inline_table(FK_ATTRIBUTES, "attribute")} LEFT JOIN {FOREIGN_KEYS} USING (attribute)
LEFT JOIN known USING (attribute, value_id) GROUP BY attribute
UNION ALL SELECT {sql.BRIDGE_TABLE_NAME}, unnest(['primary_key', 'cleaned_id', 'value_id']),
    unnest([count(*) - count(DISTINCT (cleaned_id, value_id)) FILTER (value_id IS NOT NULL),
        count(*) - count(id), count(value_id) - count(found)])
FROM stored_links LEFT JOIN known USING (attribute, value_id) LEFT JOIN stored_products ON id = cleaned_id
GROUP BY attribute"""

_STORED_PARTS = f"CASE WHEN attribute IN ({sql.string_literals(FK_ATTRIBUTES)}) THEN [cell] ELSE string_split(cell, '|') END"

_EXPECTED_VALUES = f"""(
    SELECT id AS product_id, attribute, value, id AS row_no, pos
    FROM {sql.pieces(sql.cells("stored_products", ATTRIBUTES), _STORED_PARTS)}
    WHERE NOT {sql.is_placeholder(KEY)} AND NOT {sql.is_placeholder("value")})"""

REPAIR_LINKS = f"""
WITH wanted AS (
    SELECT DISTINCT product_id, attribute, value, coalesce(stored_value_id, id) AS value_id
    FROM {_EXPECTED_VALUES} LEFT JOIN {sql.STORED_IDS} USING (attribute, value)
    LEFT JOIN {sql.assign_value_ids(_EXPECTED_VALUES, "row_no, pos", "stored_values")} USING (attribute, value)),
earlier AS (
    SELECT product_id, attribute, value_id, true AS was FROM {FOREIGN_KEYS} WHERE value_id IS NOT NULL
    UNION SELECT cleaned_id, attribute, value_id, true FROM stored_links)
SELECT attribute, count(value) FILTER (was) AS kept, count(*) - count(was) AS added, count(*) - count(value) AS removed
FROM wanted FULL JOIN earlier USING (product_id, attribute, value_id) GROUP BY 1"""

RECONCILE_LINKS = f"""
WITH expected AS (SELECT product_id, attribute, value FROM {_EXPECTED_VALUES}),
actual AS (SELECT product_id, attribute, value FROM {PRODUCT_VALUES} WHERE value IS NOT NULL)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM actual)
UNION ALL SELECT *, 'surplus' FROM (FROM actual EXCEPT FROM expected)"""

CASCADE_DELETE_PRODUCTS = """
SELECT cleaned_id, attribute, value_id FROM stored_links
WHERE cleaned_id NOT IN (SELECT id FROM stored_products JOIN delete_requests ON id = product_id)"""

_REFERENCE_COUNTS = f"""(
    SELECT attribute, value_id, coalesce(f.n, 0) AS foreign_keys, coalesce(l.n, 0) AS bridge_rows
    FROM {VALUES}
    LEFT JOIN (SELECT attribute, value_id, count(*) AS n FROM {FOREIGN_KEYS} GROUP BY ALL) f
        USING (attribute, value_id)
    LEFT JOIN (SELECT attribute, value_id, count(*) AS n FROM stored_links GROUP BY ALL) l
        USING (attribute, value_id))"""

CASCADE_DELETE_VALUES = f"""
SELECT request_id,
    CASE WHEN foreign_keys IS NULL THEN 'not_found' WHEN foreign_keys > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
    coalesce(foreign_keys, 0) AS blocking_products,
    CASE WHEN outcome = 'deleted' THEN bridge_rows ELSE 0 END AS links_removed
FROM delete_requests LEFT JOIN {_REFERENCE_COUNTS} USING (attribute, value_id) WHERE value_id IS NOT NULL"""

PRUNE_UNUSED_VALUES = f"""
SELECT attribute, value_id, value, embedding IS NOT NULL AS had_embedding
FROM {VALUES} ANTI JOIN {PRODUCT_VALUES} USING (attribute, value_id)"""

COLLAPSE_RELOADED_PRODUCTS = f"""
WITH moves AS (
    SELECT id AS cleaned_id, {KEY} AS product_key,
        CASE WHEN {sql.is_placeholder(KEY)} THEN id ELSE min(id) OVER (PARTITION BY {KEY}) END AS survivor
    FROM stored_products)
SELECT survivor AS id, product_key, count(DISTINCT cleaned_id) - 1 AS removed_copies,
    count(DISTINCT (attribute, value_id)) FILTER (value_id IS NOT NULL AND cleaned_id = survivor) AS links_before,
    count(DISTINCT (attribute, value_id)) FILTER (value_id IS NOT NULL) AS links_after
FROM moves LEFT JOIN stored_links USING (cleaned_id) GROUP BY 1, 2"""

COMPACT_DIMENSION_IDS = f"""
SELECT attribute, value_id AS old_id, row_number() OVER (PARTITION BY attribute ORDER BY value_id) AS new_id,
    foreign_keys, bridge_rows
FROM {_REFERENCE_COUNTS}"""

MERGE_VALUE_SPELLINGS = f"""
SELECT attribute, value_id, value, first_value(value_id) OVER spellings AS kept_id,
    first_value(value) OVER spellings AS kept_value, coalesce(n, 0) AS products
FROM {VALUES}
LEFT JOIN (SELECT attribute, value_id, count(*) AS n FROM {PRODUCT_VALUES} GROUP BY ALL) USING (attribute, value_id)
WHERE value IS NOT NULL
WINDOW spellings AS (
    PARTITION BY attribute, regexp_replace({sql.strip("lower(nfc_normalize(value))")}, '{sql.SPACE}+', ' ', 'g')
    ORDER BY value_id)
QUALIFY value_id <> kept_id"""
