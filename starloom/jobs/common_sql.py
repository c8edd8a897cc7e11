"""DuckDB SQL fragments shared across jobs: tokens, products, links and embedding validation."""

from collections.abc import Iterable

from starloom.spec import WORKWEAR, WORKWEAR_CELLS

KEY = WORKWEAR.key
SOURCE_COLUMNS = WORKWEAR_CELLS
ATTRIBUTES = WORKWEAR.attributes
SIZE_COLUMNS = WORKWEAR.size_columns
MERGED_COLUMNS = (*SIZE_COLUMNS, "oversized")
PRODUCT_COLUMNS = (
    *(name for name in SOURCE_COLUMNS if name not in MERGED_COLUMNS),
    *MERGED_COLUMNS,
)
FK_ATTRIBUTES = WORKWEAR.single_valued

SPACE = r"[\t-\r\x1c-\x1f\x{85}\pZ]"
BRIDGE_TABLE_NAME = "'product_data_' || attribute || '_map'"
ATTRIBUTE_DELIMITER = (
    "CASE WHEN attribute = 'product_type_attributes' THEN ',' ELSE ';' END"
)


def string_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def inline_table(values: Iterable[str], column: str) -> str:
    return f"(SELECT unnest([{string_literals(values)}]) AS {column})"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def is_placeholder(text: str) -> str:
    return f"coalesce(lower({strip(text)}) IN ('', 'nan', 'none'), true)"


def null_if_placeholder(text: str) -> str:
    return f"CASE WHEN NOT {is_placeholder(text)} THEN {strip(text)} END"


def normalized(name: str, text: str | None = None) -> str:
    delimiter = "," if name == "product_type_attributes" else ";"
    trimmed = strip(text or f'"{name}"')
    return f"nullif(regexp_replace({trimmed}, '{SPACE}*{delimiter}{SPACE}*', ' | ', 'g'), 'nan') AS \"{name}\""


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def is_integer(text: str) -> str:
    return f"(regexp_full_match({text}, ' *[+-]?[0-9]+ *') AND try_cast({text} AS BIGINT) IS NOT NULL)"


INFERRED_KIND = f"""CASE
    WHEN bool_and(coalesce({is_integer("cell")}, false)) THEN 'BIGINT'
    WHEN bool_and(coalesce({is_number("cell")}, true)) THEN 'DECIMAL'
    WHEN bool_and(coalesce(lower(cell) IN ('true', 'false'), false)) THEN 'BOOLEAN'
    ELSE 'TEXT' END"""

CELL_IS_LIST = rf"""coalesce(
    contains(cell, {ATTRIBUTE_DELIMITER}) OR regexp_matches({strip("cell")}, '{SPACE}\|{SPACE}'), false)"""

UPDATES = "(SELECT DISTINCT * FROM catalog_updates)"


def cells(relation: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots ``columns`` to ``attribute``, ``cell`` and ``place`` (the column position)."""
    structs = ", ".join(
        f"{{'attribute': '{name}', 'cell': \"{name}\", 'place': {position}}}"
        for position, name in enumerate(columns, 1)
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {relation})"


def pieces(unpivoted: str, array_expr: str) -> str:
    """Build a subquery that explodes ``array_expr`` into rows with a trimmed ``value`` and its index ``pos``."""
    exploded = f"SELECT *, unnest({array_expr}) AS piece, generate_subscripts({array_expr}, 1) AS pos FROM {unpivoted}"
    return f"(SELECT *, {strip('piece')} AS value FROM ({exploded}))"


def split_cells(relation: str, columns: Iterable[str]) -> str:
    return pieces(
        cells(relation, columns),
        f"string_split(replace(cell, {ATTRIBUTE_DELIMITER}, ';'), ';')",
    )


def tokens(relation: str, columns: Iterable[str] = ATTRIBUTES) -> str:
    return f"(SELECT * FROM {split_cells(relation, columns)} WHERE value NOT IN ('', 'nan'))"


def products(relation: str) -> str:
    """Build a subquery that keeps the first row per exact key and adds ``id`` and the join key ``product_key``."""
    deduplicated = f"SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_no) = 1"
    return f"(SELECT *, row_number() OVER (ORDER BY row_no) AS id, {null_if_placeholder(KEY)} AS product_key FROM ({deduplicated}))"


def merged_sizes(relation: str) -> str:
    agg_exprs = ", ".join(
        f"coalesce(array_to_string(list_sort(list(DISTINCT {strip(name)}) FILTER ({name} <> '')), '; '), '') AS {name}"
        for name in MERGED_COLUMNS
    )
    return f"(SELECT {KEY} AS product_key, {agg_exprs} FROM {relation} WHERE {KEY} IS NOT NULL GROUP BY 1)"


def product_table(relation: str) -> str:
    columns = (
        normalized(name, f'{"s" if name in MERGED_COLUMNS else "p"}."{name}"')
        for name in PRODUCT_COLUMNS
    )
    return f"""(SELECT id, row_no, {", ".join(columns)}
        FROM {products(relation)} p LEFT JOIN {merged_sizes(relation)} s ON p.{KEY} = s.product_key)"""


def multi_valued(relation: str) -> str:
    return f"(SELECT DISTINCT attribute FROM {cells(products(relation), ATTRIBUTES)} WHERE {CELL_IS_LIST})"


LINK_PARTS = f"string_split(replace(cell, {ATTRIBUTE_DELIMITER}, '|'), '|')"


def linked_values(relation: str) -> str:
    """Build a subquery of the values linked to each product, with ``is_bridge`` set for multi-valued attributes."""
    flagged = f"""(SELECT *, bool_or({CELL_IS_LIST}) OVER (PARTITION BY attribute) AS is_bridge
        FROM {cells(products(relation), ATTRIBUTES)})"""
    exploded = pieces(flagged, f"CASE WHEN is_bridge THEN {LINK_PARTS} ELSE [cell] END")
    return f"""(SELECT product_key, row_no, attribute, pos, value, is_bridge FROM {exploded}
        WHERE product_key IS NOT NULL AND NOT {is_placeholder("value")})"""


def assign_value_ids(
    occurrences: str,
    order: str,
    existing: str = "(SELECT '' AS attribute, 0 AS id, '' AS value)",
) -> str:
    """Build a subquery of ``attribute``, ``value``, first ``row_no`` and new ``id`` for values not in ``existing``."""
    return f"""(
    SELECT attribute, value, row_no,
        coalesce(last_id, 0) + row_number() OVER (PARTITION BY attribute ORDER BY {order}) AS id
    FROM (SELECT * FROM {occurrences} QUALIFY row_number() OVER (PARTITION BY attribute, value ORDER BY {order}) = 1)
    ANTI JOIN {existing} USING (attribute, value)
    LEFT JOIN (SELECT attribute, max(id) AS last_id FROM {existing} GROUP BY 1) USING (attribute))"""


def all_occurrences(relation: str) -> str:
    return f"""(SELECT attribute, value, 0 AS tier, row_no, pos FROM {tokens(relation)}
        UNION ALL SELECT attribute, value, 1, row_no, pos FROM {linked_values(relation)})"""


def size_occurrences(relation: str) -> str:
    return f"(SELECT 'sizes' AS attribute, value, place, row_no, pos FROM {tokens(relation, SIZE_COLUMNS)})"


STORED_IDS = "(SELECT attribute, value, min(id) AS stored_value_id FROM stored_values GROUP BY ALL)"

FOREIGN_KEYS = "({})".format(
    " UNION ALL ".join(
        f"SELECT id AS product_id, {KEY} AS product_key, '{name}' AS attribute, {name}_id AS value_id "
        "FROM stored_products"
        for name in FK_ATTRIBUTES
    )
)

VALUES = "(SELECT attribute, id AS value_id, value, embedding FROM stored_values)"

PRODUCT_VALUES = f"""(
    SELECT DISTINCT product_id, attribute, value_id, value
    FROM (SELECT product_id, attribute, value_id FROM {FOREIGN_KEYS}
        UNION ALL SELECT cleaned_id, attribute, value_id FROM stored_links)
    JOIN {VALUES} USING (attribute, value_id)
    WHERE product_id IN (SELECT id FROM stored_products))"""

IS_VALID_EMBEDDING = """coalesce(len(list_filter(embedding, lambda x: isfinite(x))) = 384 AND len(embedding) = 384
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0, false)"""
