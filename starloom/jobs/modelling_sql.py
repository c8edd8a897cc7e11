"""DuckDB reference queries for the exact results of :mod:`starloom.jobs.modelling`."""

from starloom.jobs import common_sql as sql
from starloom.jobs.common_sql import ATTRIBUTES, KEY

_PRODUCTS = sql.products("catalog_rows")
_LINKED_VALUES = sql.linked_values("catalog_rows")

SPLIT_MULTIVALUE = f"""
SELECT row_no, attribute, (row_number() OVER (PARTITION BY row_no, attribute ORDER BY pos))::INTEGER AS position,
    value AS token
FROM {sql.split_cells("catalog_rows", ATTRIBUTES)} WHERE value <> ''"""

SPLIT_CANONICAL = f"""
SELECT id AS product_id, attribute AS column_name,
    (row_number() OVER (PARTITION BY id, attribute ORDER BY pos))::INTEGER AS position, value AS token
FROM {sql.pieces(sql.cells("stored_products", (*ATTRIBUTES, *sql.SIZE_COLUMNS)), "string_split(cell, '|')")}
WHERE value <> ''"""

NORMALIZE_MULTIVALUES = f"SELECT row_no, {', '.join(map(sql.normalized, sql.SOURCE_COLUMNS))} FROM catalog_rows"

_CASTS = {
    **{
        name: f"CASE WHEN {sql.is_number(name)} THEN try_cast({name} AS DECIMAL(10, 2)) END"
        for name in ("list_price", "weight_kg", "pack_count")
    },
    "stock_count": f"CASE WHEN {sql.is_integer('stock_count')} THEN stock_count::BIGINT END",
    "in_stock": "CASE lower(in_stock) WHEN 'true' THEN true WHEN 'false' THEN false END",
}
_FAILED_CAST_EXPRS = (
    f"CASE WHEN u.{name} IS NOT NULL AND ({_CASTS[name]}) IS NULL THEN '{name}' END"
    for name in sorted(_CASTS)
)

CAST_TO_PROFILE = f"""
SELECT row_no, barcode, {", ".join(f"{cast} AS {name}" for name, cast in _CASTS.items())},
    concat_ws(',', {", ".join(_FAILED_CAST_EXPRS)}) AS unfit_columns
FROM {sql.UPDATES} u"""

SURROGATE_IDS = """
SELECT *, row_number() OVER (ORDER BY source, row_no) AS id
FROM (SELECT 'catalog_rows' AS source, row_no FROM catalog_rows
    UNION SELECT 'catalog_updates', row_no FROM catalog_updates)"""

DEDUP_KEEP_FIRST = f"""
SELECT *, count(*) OVER (PARTITION BY {KEY}) AS variant_rows FROM catalog_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY {KEY})"""

MERGE_SIZES = f"SELECT * FROM {sql.merged_sizes('catalog_rows')}"

BUILD_PRODUCT_DATA = (
    f"SELECT * EXCLUDE (row_no) FROM {sql.product_table('catalog_rows')}"
)

DETECT_CARDINALITY = f"""
SELECT attribute, CASE WHEN bool_or(is_list) THEN 'many_to_many' ELSE 'single' END AS relation,
    count(*) FILTER (is_list) AS list_products, min(row_no) FILTER (is_list) AS first_row_no
FROM (SELECT *, {sql.CELL_IS_LIST} AS is_list FROM {sql.cells(_PRODUCTS, ATTRIBUTES)}) GROUP BY 1"""

DIMENSION_IDS = f"SELECT attribute, id, value FROM {sql.assign_value_ids(sql.tokens('catalog_rows'), 'row_no, pos')}"

SIZE_DICTIONARY = f"SELECT id, value FROM {sql.assign_value_ids(sql.size_occurrences('catalog_rows'), 'place, row_no, pos')}"

PRODUCT_SIZE_BRIDGE = f"""
SELECT {sql.strip(KEY)} AS product_key, attribute AS size_column, value, id AS size_id,
    count(DISTINCT row_no) AS variant_rows
FROM {sql.tokens("catalog_rows", sql.SIZE_COLUMNS)} JOIN ({SIZE_DICTIONARY}) USING (value)
WHERE NOT {sql.is_placeholder(KEY)} AND NOT {sql.is_placeholder("value")} GROUP BY 1, 2, 3, 4"""

_VALUE_IDS = sql.assign_value_ids(
    sql.all_occurrences("catalog_rows"), "tier, row_no, pos"
)

LINK_FOREIGN_KEYS = f"""
SELECT product_id, attribute, v.id AS value_id, value
FROM (SELECT id AS product_id, product_key, attribute FROM {sql.cells(_PRODUCTS, ATTRIBUTES)}
    WHERE attribute NOT IN {sql.multi_valued("catalog_rows")})
LEFT JOIN (SELECT product_key, attribute, arg_max(value, row_no) AS value FROM {_LINKED_VALUES} GROUP BY 1, 2)
    USING (product_key, attribute)
LEFT JOIN {_VALUE_IDS} v USING (attribute, value)"""

BUILD_BRIDGES = f"""
SELECT DISTINCT attribute, p.id AS cleaned_id, v.id AS value_id, value
FROM {_LINKED_VALUES} JOIN {_PRODUCTS} p USING (product_key) JOIN {_VALUE_IDS} v USING (attribute, value)
WHERE is_bridge"""

BRAND_CERTIFICATION_COUNTS = f"""
WITH products AS (SELECT * FROM {_PRODUCTS} WHERE product_key IS NOT NULL)
SELECT b.brand, c.value AS certification, count(DISTINCT p.id) AS products
FROM products p
JOIN (SELECT product_key, arg_max({sql.strip("brand")}, row_no) AS brand FROM products
    WHERE NOT {sql.is_placeholder("brand")} GROUP BY 1) b USING (product_key)
JOIN {sql.pieces("products", "regexp_split_to_array(certification, '[;|]')")} c USING (product_key)
WHERE NOT {sql.is_placeholder("c.value")} GROUP BY 1, 2"""
