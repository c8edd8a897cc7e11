"""DuckDB SQL queries that reproduce the exact results of :mod:`starloom.jobs.profiling`."""

from starloom.jobs import common_sql as sql
from starloom.jobs.common_sql import ATTRIBUTES, KEY

RAW_PROFILE = f"""(
    SELECT place AS position, attribute AS column_name, {sql.INFERRED_KIND} AS kind,
        count(*) - count(cell) AS null_cells, coalesce(max(length(cell)), 0)::INTEGER AS max_length,
        count(*) FILTER (abs(try_cast(cell AS DOUBLE)) >= 99999999.995) AS too_large
    FROM {sql.cells("catalog_rows", sql.SOURCE_COLUMNS)} GROUP BY 1, 2)"""

_SQL_TYPE = """CASE WHEN kind = 'DECIMAL' THEN 'DECIMAL(10, 2)' WHEN kind <> 'TEXT' OR max_length > 255 THEN kind
    ELSE 'VARCHAR(' || greatest(max_length, 10) || ')' END AS sql_type"""

PROFILE_TYPES = f"""
SELECT position, column_name, {_SQL_TYPE}, null_cells, max_length,
    CASE WHEN kind = 'DECIMAL' THEN too_large ELSE 0 END AS overflow_cells
FROM {RAW_PROFILE}"""

PROFILE_PRODUCT_TYPES = f"""
SELECT position, column_name, {_SQL_TYPE}, CASE WHEN kind = 'TEXT' THEN max_length END AS max_length
FROM (SELECT place AS position, attribute AS column_name, coalesce(max(length(cell)), 0)::INTEGER AS max_length
    FROM {sql.cells(sql.product_table("catalog_rows"), sql.PRODUCT_COLUMNS)} GROUP BY 1, 2)
JOIN (SELECT column_name, CASE WHEN contains(column_name, 'size') THEN 'TEXT' ELSE kind END AS kind
    FROM {RAW_PROFILE}) USING (column_name)"""

_SPLIT_COLUMNS = (*ATTRIBUTES, *sql.SIZE_COLUMNS)

FILTER_TOKENS = f"""
SELECT attribute AS column_name, count(*) - count(value) AS null_cells, count(*) FILTER (value = '') AS blank,
    count(*) FILTER (value = 'nan') AS dropped_nan,
    count(*) FILTER (value <> 'nan' AND lower(value) IN ('nan', 'none')) AS unlinkable,
    count(*) FILTER (lower(value) NOT IN ('', 'nan', 'none')) AS kept
FROM (SELECT attribute, value FROM {sql.split_cells("catalog_rows", _SPLIT_COLUMNS)}
    UNION ALL SELECT attribute, cell FROM {sql.cells("catalog_rows", _SPLIT_COLUMNS)} WHERE cell IS NULL)
GROUP BY 1"""

DISTINCT_VALUES = f"""
SELECT attribute, value, min(row_no) AS first_row_no, count(DISTINCT row_no) AS row_count,
    count(DISTINCT {KEY}) AS key_count
FROM {sql.tokens("catalog_rows")} GROUP BY 1, 2"""

ATTRIBUTE_DEPENDENCIES = f"""
WITH filled AS (
    SELECT id, attribute, {sql.strip("cell")} AS cell
    FROM {sql.cells(sql.products("catalog_rows"), ATTRIBUTES)} WHERE NOT {sql.is_placeholder("cell")}),
together AS (
    SELECT a.attribute AS determinant, b.attribute AS dependent, a.cell, b.cell AS other, count(*) AS n
    FROM filled a JOIN filled b USING (id) GROUP BY ALL),
per_cell AS (SELECT determinant, dependent, cell, sum(n) AS total, max(n) AS most FROM together GROUP BY ALL)
SELECT determinant, dependent, coalesce(sum(total), 0)::BIGINT AS products, count(cell) AS determinant_values,
    coalesce(sum(total - most), 0)::BIGINT AS exceptions, 1 - sum(total - most) / sum(total) AS strength
FROM (SELECT * FROM {sql.inline_table(ATTRIBUTES, "determinant")}, {sql.inline_table(ATTRIBUTES, "dependent")})
LEFT JOIN per_cell USING (determinant, dependent)
WHERE determinant <> dependent GROUP BY 1, 2"""

SIZE_CONVERSION_CHART = f"""
WITH cleaned AS (
    SELECT {sql.null_if_placeholder("product_type")} AS product_type, {sql.null_if_placeholder("eu_size")} AS eu_size,
        attribute[1:2] AS region, {sql.null_if_placeholder("cell")} AS size
    FROM {sql.cells("catalog_rows", ["uk_size", "us_size"])}),
counted AS (SELECT *, count(*) AS agreeing_rows FROM cleaned WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT *, (sum(agreeing_rows) OVER (PARTITION BY product_type, eu_size, region))::BIGINT AS total_rows
FROM counted
QUALIFY row_number() OVER (PARTITION BY product_type, eu_size, region ORDER BY agreeing_rows DESC, size) = 1"""

FILTER_KEYS = f"""
SELECT min(row_no) AS first_row_no, {KEY} AS product_key,
    CASE WHEN {KEY} IS NULL THEN 'null' ELSE coalesce(nullif(lower({sql.strip(KEY)}), ''), 'blank') END AS reason,
    count(*) AS row_count,
    arg_min({" + ".join(f"(NOT {sql.is_placeholder(name)})::INTEGER" for name in ATTRIBUTES)}, row_no) AS lost_attributes
FROM catalog_rows WHERE {sql.is_placeholder(KEY)} GROUP BY {KEY}"""

KEY_COLLISIONS = f"""
SELECT *, count(*) OVER folded AS spellings, first_row_no = min(first_row_no) OVER folded AS is_first
FROM (SELECT {KEY} AS product_key, lower({sql.strip(KEY)}) AS folded_key, count(*) AS row_count,
        min(row_no) AS first_row_no
    FROM catalog_rows WHERE NOT {sql.is_placeholder(KEY)} GROUP BY ALL)
WINDOW folded AS (PARTITION BY folded_key) QUALIFY spellings > 1"""

VARIANT_CONFLICTS = f"""
WITH cleaned AS (
    SELECT {KEY} AS product_key, attribute, row_no, {sql.null_if_placeholder("cell")} AS value
    FROM {sql.cells("catalog_rows", ATTRIBUTES)} WHERE {KEY} IS NOT NULL)
SELECT product_key, attribute, kept_value, count(*) AS conflicting_rows, count(DISTINCT value) AS lost_values,
    min(row_no) AS first_conflict_row_no
FROM (SELECT *, first_value(value) OVER (PARTITION BY product_key, attribute ORDER BY row_no) AS kept_value
    FROM cleaned)
WHERE value IS NOT NULL AND value IS DISTINCT FROM kept_value GROUP BY 1, 2, 3"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE coded AS (
    SELECT DISTINCT {sql.strip(KEY)} AS product_key, {sql.null_if_placeholder("barcode")} AS code
    FROM catalog_rows WHERE NOT {sql.is_placeholder(KEY)}),
spokes AS (SELECT product_key AS a, min(product_key) OVER (PARTITION BY code) AS b FROM coded WHERE code IS NOT NULL),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reach(origin, product_key) AS (
    SELECT DISTINCT product_key, product_key FROM coded WHERE product_key NOT IN (SELECT a FROM edges WHERE b < a)
    UNION SELECT origin, b FROM reach JOIN edges ON product_key = a WHERE b > origin)
SELECT product_key, min(origin) AS family_key, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reach GROUP BY 1"""
