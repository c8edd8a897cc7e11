"""DuckDB reference queries for :mod:`starloom.jobs.loading`."""

from starloom.jobs import common_sql as sql
from starloom.jobs.common_sql import ATTRIBUTES, KEY, UPDATES
from starloom.jobs.csv_files_sql import PARSED_FILES
from starloom.jobs.profiling_sql import RAW_PROFILE
from starloom.jobs.upkeep_sql import LOAD_COUNTS

_STORED_COUNTS = f"(SELECT table_name, row_count AS rows_before FROM ({LOAD_COUNTS}))"


def _added_rows(source: str, keep_stored: bool) -> str:
    """Build a subquery counting the rows ``source`` adds per table, in an append (``keep_stored``) or full load."""
    return f"""(
    WITH known AS (SELECT attribute, value, id FROM stored_values WHERE {keep_stored}),
    new_values AS {sql.assign_value_ids(sql.all_occurrences(source), "tier, row_no, pos", "known")},
    ids AS (
        SELECT attribute, value, min(id) AS value_id
        FROM (FROM known UNION ALL BY NAME FROM new_values) GROUP BY ALL),
    owners AS (
        SELECT id AS new_id, NULL AS cleaned_id, product_key FROM {sql.products(source)}
        UNION ALL SELECT NULL, id, {KEY} FROM stored_products WHERE {keep_stored}),
    new_pairs AS (
        SELECT DISTINCT new_id, cleaned_id, attribute, value
        FROM {sql.linked_values(source)} JOIN owners USING (product_key) JOIN ids USING (attribute, value)
        ANTI JOIN stored_links USING (cleaned_id, attribute, value_id))
    SELECT 'rawdata' AS table_name, count(*) AS added FROM {source}
    UNION ALL SELECT 'product_data', count(new_id) FROM owners
    UNION ALL SELECT 'sizes', count(*)
    FROM (SELECT value FROM {sql.size_occurrences(source)} EXCEPT SELECT value FROM stored_sizes WHERE {keep_stored})
    UNION ALL SELECT attribute, count(value)
    FROM {sql.inline_table(ATTRIBUTES, "attribute")} LEFT JOIN new_values USING (attribute) GROUP BY 1
    UNION ALL SELECT {sql.BRIDGE_TABLE_NAME}, count(value)
    FROM {sql.multi_valued(source)} LEFT JOIN new_pairs USING (attribute) GROUP BY 1)"""


NORMALIZE_CATALOG = (
    f"SELECT table_name, added AS row_count FROM {_added_rows('catalog_rows', False)}"
)

FULL_REFRESH = f"""
SELECT table_name, rows_before, row_count AS rows_after,
    CASE WHEN NOT ends_with(table_name, '_map') THEN nullif(row_count, 0) END AS max_id
FROM {_STORED_COUNTS} FULL JOIN ({NORMALIZE_CATALOG}) USING (table_name)"""

APPEND_LOAD = f"""
SELECT table_name, coalesce(s.rows_before, 0) AS rows_before,
    coalesce(s.rows_before, 0) + coalesce(added, 0) AS rows_after
FROM {_STORED_COUNTS} s FULL JOIN {_added_rows(UPDATES, True)} USING (table_name)"""

RESUME_FAILED_LOAD = f"""
SELECT unnest(['failed', 'resumed', 'repeated']) AS phase, table_name,
    unnest([rows_before, rows_after, rows_after]) AS row_count
FROM ({APPEND_LOAD}) WHERE table_name IN ('rawdata', 'product_data', 'sizes')"""

LOAD_CATALOG_FILES = f"""{PARSED_FILES},
export_rows AS (SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS row_no FROM file_rows)
SELECT DISTINCT id AS product_id, product_key, attribute, value, is_bridge
FROM (SELECT * FROM {sql.linked_values("export_rows")}
    QUALIFY is_bridge OR row_no = max(row_no) OVER (PARTITION BY product_key, attribute))
JOIN {sql.products("export_rows")} USING (product_key)"""

TRIAL_LOAD = f"""
SELECT * FROM (
    SELECT 'rawdata' AS table_name, row_number() OVER (ORDER BY row_no) AS id, row_no, {KEY} AS value
    FROM catalog_rows
    UNION ALL SELECT 'product_data', id, row_no, {KEY} FROM {sql.products("catalog_rows")}
    UNION ALL SELECT attribute, id, row_no, value FROM {sql.assign_value_ids(sql.tokens("catalog_rows"), "row_no, pos")})
WHERE id <= 21"""

LOAD_RAWDATA = f"""
SELECT column_name, kind, count(cell) AS filled,
    coalesce(sum(CASE kind WHEN 'TEXT' THEN length(cell) WHEN 'BOOLEAN' THEN (lower(cell) = 'true')::INTEGER
        ELSE cell::DECIMAL(28, 2) END), 0)::DECIMAL(38, 2) AS total,
    max(id) FILTER (cell IS NULL) AS last_null_id
FROM {sql.cells("(SELECT *, row_number() OVER (ORDER BY row_no) AS id FROM catalog_rows)", sql.SOURCE_COLUMNS)}
JOIN (SELECT column_name, CASE WHEN kind = 'DECIMAL' AND too_large > 0 THEN 'TEXT' ELSE kind END AS kind
    FROM {RAW_PROFILE}) ON attribute = column_name
GROUP BY 1, 2"""


def _control_totals(
    table: str,
    text_columns: list[str],
    other_columns: list[str],
    vector_size_expr: str = "0",
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        {" + ".join(f"count(*) - count({name})" for name in (*text_columns, *other_columns))} AS null_cells,
        coalesce(sum(length(concat({", ".join(text_columns)}))), 0)::BIGINT AS text_chars,
        coalesce(sum({vector_size_expr}), 0)::BIGINT AS vector_components
    FROM {table}"""


_TYPED_COLUMNS = [
    "id",
    "list_price",
    "weight_kg",
    "pack_count",
    "stock_count",
    "in_stock",
]
_TYPED_COLUMNS += [f"{name}_id" for name in sql.FK_ATTRIBUTES]

DELIVER_TO_DATABASE = " UNION ALL ".join(
    [
        _control_totals(
            "stored_products",
            [name for name in sql.SOURCE_COLUMNS if name not in _TYPED_COLUMNS],
            _TYPED_COLUMNS,
        ),
        _control_totals(
            "stored_values",
            ["attribute", "value"],
            ["id", "embedding"],
            "len(embedding)",
        ),
        _control_totals("stored_links", ["attribute"], ["cleaned_id", "value_id"]),
        _control_totals("stored_sizes", ["value"], ["id"]),
    ]
)

PURGE_SUPERSEDED_DATA = f"""
WITH appended AS MATERIALIZED ({APPEND_LOAD})
SELECT 'appended' AS phase, table_name, rows_after AS row_count, rows_after AS rows_in_storage FROM appended
UNION ALL
SELECT 'refreshed', table_name, row_count, coalesce(row_count, 0)
FROM appended FULL JOIN ({NORMALIZE_CATALOG}) USING (table_name)"""
