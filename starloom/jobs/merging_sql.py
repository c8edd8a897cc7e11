"""DuckDB reference queries for :mod:`starloom.jobs.merging`."""

from starloom.jobs import common_sql as sql
from starloom.jobs.common_sql import ATTRIBUTES, KEY, FK_ATTRIBUTES, STORED_IDS, UPDATES

_STORED_SIZES = "(SELECT 'sizes' AS attribute, id, value FROM stored_sizes)"

INSERT_IF_ABSENT = f"""
SELECT attribute AS table_name, id, value, false AS inserted FROM stored_values
UNION ALL SELECT attribute, id, value, false FROM {_STORED_SIZES}
UNION ALL SELECT attribute, id, value, true FROM {sql.assign_value_ids(sql.tokens(UPDATES), "row_no, pos", "stored_values")}
UNION ALL SELECT attribute, id, value, true
FROM {sql.assign_value_ids(sql.size_occurrences(UPDATES), "place, row_no, pos", _STORED_SIZES)}"""

INCOMING_LIST_VALUES = f"""(
    SELECT row_no, {sql.strip(KEY)} AS product_key, attribute, pos, value
    FROM {sql.pieces(sql.cells(UPDATES, ATTRIBUTES), sql.LINK_PARTS)}
    WHERE NOT {sql.is_placeholder(KEY)} AND NOT {sql.is_placeholder("value")})"""

GET_OR_CREATE_IDS = f"""
WITH delivered AS {INCOMING_LIST_VALUES}
SELECT DISTINCT d.row_no, attribute, value, coalesce(stored_value_id, id) AS value_id,
    stored_value_id IS NULL AS created
FROM delivered d LEFT JOIN {STORED_IDS} USING (attribute, value)
LEFT JOIN {sql.assign_value_ids("delivered", "row_no, pos", "stored_values")} USING (attribute, value)"""

UPDATE_FOREIGN_KEYS = f"""
WITH writes AS (SELECT * FROM {sql.linked_values(UPDATES)} WHERE NOT is_bridge)
SELECT product_id, attribute, value_id AS old_id, coalesce(stored_value_id, id, value_id) AS new_id, value
FROM {sql.FOREIGN_KEYS}
LEFT JOIN (SELECT product_key, attribute, arg_max(value, row_no) AS value FROM writes GROUP BY 1, 2)
    USING (product_key, attribute)
LEFT JOIN {STORED_IDS} USING (attribute, value)
LEFT JOIN {sql.assign_value_ids("writes", "row_no", "stored_values")} USING (attribute, value)"""

MERGE_BRIDGE_PAIRS = f"""
SELECT DISTINCT cleaned_id, attribute, value, stored_value_id
FROM {sql.linked_values(UPDATES)}
JOIN (SELECT id AS cleaned_id, {KEY} AS product_key FROM stored_products) USING (product_key)
LEFT JOIN {STORED_IDS} USING (attribute, value)
ANTI JOIN (SELECT *, value_id AS stored_value_id FROM stored_links) USING (cleaned_id, attribute, stored_value_id)
WHERE is_bridge"""

PROMOTE_FK_TO_BRIDGE = f"""
SELECT attribute, product_id AS cleaned_id, value_id, NOT EXISTS (
    SELECT 1 FROM stored_links l
    WHERE l.cleaned_id = h.product_id AND l.attribute = h.attribute AND l.value_id = h.value_id) AS added
FROM {sql.PRODUCT_VALUES} h
WHERE attribute IN ({sql.string_literals(FK_ATTRIBUTES)}) AND attribute IN {sql.multi_valued(UPDATES)}"""

_UPDATE_COLUMNS = ("product_name", *ATTRIBUTES)

UPSERT_PRODUCTS = f"""
WITH sources AS (
    SELECT row_no, {sql.strip(KEY)} AS product_key, {", ".join(map(sql.normalized, _UPDATE_COLUMNS))}
    FROM catalog_updates WHERE NOT {sql.is_placeholder(KEY)}
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY batch_no DESC, row_no) = 1),
existing AS (SELECT id, {KEY} AS product_key, {", ".join(_UPDATE_COLUMNS)} FROM stored_products)
SELECT id, product_key, 'kept' AS action, {", ".join(_UPDATE_COLUMNS)} FROM existing ANTI JOIN sources USING (product_key)
UNION ALL SELECT id, product_key, 'updated', sources.* EXCLUDE (row_no, product_key)
FROM existing JOIN sources USING (product_key)
UNION ALL SELECT (SELECT coalesce(max(id), 0) FROM existing) + row_number() OVER (ORDER BY row_no), product_key,
    'inserted', {", ".join(_UPDATE_COLUMNS)}
FROM sources ANTI JOIN existing USING (product_key)"""

ADD_FK_COLUMNS = f"""
SELECT attribute || '_id' AS column_name, attribute NOT IN ({sql.string_literals(FK_ATTRIBUTES)}) AS added,
    (SELECT count(*) FROM stored_products) AS row_count, count(value_id) AS filled
FROM {sql.inline_table(ATTRIBUTES, "attribute")} LEFT JOIN {sql.FOREIGN_KEYS} USING (attribute)
WHERE NOT added OR attribute NOT IN {sql.multi_valued("catalog_rows")} GROUP BY attribute"""

_FIRST_PER_BATCH = f"""(
    SELECT * FROM catalog_updates QUALIFY row_number() OVER (PARTITION BY batch_no, {KEY} ORDER BY row_no) = 1)"""

CARDINALITY_DRIFT = f"""
SELECT batch_no, attribute, count(*) FILTER ({sql.CELL_IS_LIST}) AS list_products,
    CASE WHEN attribute IN ({sql.string_literals(FK_ATTRIBUTES)}) AND list_products > 0 THEN 'needs_bridge'
        WHEN attribute NOT IN ({sql.string_literals(FK_ATTRIBUTES)}) AND list_products = 0 THEN 'looks_single'
        ELSE 'unchanged' END AS drift
FROM {sql.cells(_FIRST_PER_BATCH, ATTRIBUTES)} GROUP BY 1, 2"""

_CHANGED_COLUMN_EXPRS = (
    f"CASE WHEN s.{name} IS DISTINCT FROM e.{name} THEN '{name}' END"
    for name in sorted(ATTRIBUTES)
)

CATALOG_DIFF = f"""
WITH s AS (
    SELECT *, {sql.strip(KEY)} AS product_key FROM stored_products WHERE NOT {sql.is_placeholder(KEY)}
    QUALIFY id = max(id) OVER (PARTITION BY product_key)),
e AS (
    SELECT row_no, {sql.strip(KEY)} AS product_key, {", ".join(map(sql.normalized, ATTRIBUTES))}
    FROM catalog_rows WHERE NOT {sql.is_placeholder(KEY)} QUALIFY row_no = min(row_no) OVER (PARTITION BY product_key)),
compared AS (
    SELECT product_key, id, row_no, concat_ws(',', {", ".join(_CHANGED_COLUMN_EXPRS)}) AS differing
    FROM s FULL JOIN e USING (product_key))
SELECT product_key,
    CASE WHEN id IS NULL THEN 'added' WHEN row_no IS NULL THEN 'removed' WHEN differing <> '' THEN 'changed'
        ELSE 'unchanged' END AS status,
    id AS stored_id, row_no, CASE WHEN status = 'changed' THEN differing ELSE '' END AS changed_attributes
FROM compared"""

_TRACKED_COLUMNS = ", ".join(f'"{name}"' for name in sql.ATTRIBUTES)

PRODUCT_HISTORY = f"""
WITH states AS (
    SELECT {sql.null_if_placeholder(sql.KEY)} AS product_key, NULL::INTEGER AS from_batch, {_TRACKED_COLUMNS} FROM stored_products
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY id DESC) = 1
    UNION ALL
    SELECT {sql.null_if_placeholder(sql.KEY)} AS product_key, batch_no, {", ".join(map(sql.normalized, sql.ATTRIBUTES))}
    FROM catalog_updates QUALIFY row_number() OVER (PARTITION BY product_key, batch_no ORDER BY row_no) = 1),
changes AS (
    SELECT * FROM states WHERE product_key IS NOT NULL
    QUALIFY [{_TRACKED_COLUMNS}] IS DISTINCT FROM lag([{_TRACKED_COLUMNS}]) OVER (PARTITION BY product_key ORDER BY from_batch NULLS FIRST))
SELECT product_key, (row_number() OVER in_time)::INTEGER AS version, from_batch,
    lead(from_batch) OVER in_time AS to_batch, {_TRACKED_COLUMNS}
FROM changes WINDOW in_time AS (PARTITION BY product_key ORDER BY from_batch NULLS FIRST)"""
