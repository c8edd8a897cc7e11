"""DuckDB reference queries for :mod:`starloom.jobs.csv_files`, assuming no file has an unclosed quote."""

from starloom.jobs.common_sql import (
    SOURCE_COLUMNS,
    INFERRED_KIND,
    inline_table,
    strip,
    string_literals,
)
from starloom.sources.csv_exports import NULL_MARKERS
from starloom.spec import WORKWEAR

# Each field is matched together with its trailing comma or newline.
PARSED_FILES = rf"""
WITH matched AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{{FEFF}}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS found
    FROM catalog_files),
terminated AS (SELECT file_id, unnest(found) AS raw, generate_subscripts(found, 1) AS n FROM matched),
lined AS (
    SELECT file_id, n, regexp_replace(raw, '(,|\r?\n)$', '') AS raw,
        count(*) FILTER (ends_with(raw, chr(10))) OVER (
            PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM terminated),
filled AS (SELECT *, count(*) OVER (PARTITION BY file_id, line) AS width FROM lined QUALIFY width > 1 OR raw <> ''),
fields AS (
    SELECT file_id, width::INTEGER AS width,
        dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
        (row_number() OVER (PARTITION BY file_id, line ORDER BY n))::INTEGER AS position,
        CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS field
    FROM filled),
headers AS (
    SELECT file_id, position, field AS header, width AS header_fields,
        regexp_replace(regexp_replace(lower({strip("field")}), '[^\pL\pM\p{{Nd}}\p{{Pc}}]', '_', 'g'),
            '^(\p{{Nd}})', 'col_\1')[1:63] AS column_name
    FROM fields WHERE record_no = 0),
header_names AS (SELECT file_id, column_name, count(*)::INTEGER AS occurrences FROM headers GROUP BY ALL),
problems AS (
    SELECT file_id, 'duplicate' AS problem, column_name, occurrences FROM header_names WHERE occurrences > 1
    UNION ALL SELECT file_id, 'reserved', column_name, occurrences FROM header_names WHERE column_name IN ('id', '')
    UNION ALL SELECT file_id, 'missing', column_name, 0
    FROM (SELECT * FROM catalog_files, {inline_table(WORKWEAR.required_columns, "column_name")})
    ANTI JOIN header_names USING (file_id, column_name)),
records AS (
    SELECT file_id, record_no, header_fields, width AS record_fields
    FROM fields JOIN headers USING (file_id, position) WHERE record_no > 0 AND position = 1),
accepted AS (SELECT * FROM records ANTI JOIN problems USING (file_id) WHERE record_fields <= header_fields),
file_cells AS (
    SELECT file_id, record_no, column_name, CASE WHEN field NOT IN ({string_literals(NULL_MARKERS)}) THEN field END AS cell
    FROM accepted JOIN headers USING (file_id) LEFT JOIN fields USING (file_id, record_no, position)),
file_rows AS (
    SELECT file_id, record_no,
        {", ".join(f'''max(cell) FILTER (column_name = '{name}') AS "{name}"''' for name in SOURCE_COLUMNS)}
    FROM file_cells GROUP BY ALL)
"""

CSV_SCAN = f"{PARSED_FILES} SELECT * FROM file_rows"

CSV_RAGGED_RECORDS = f"""{PARSED_FILES}
SELECT *, CASE WHEN record_fields < header_fields THEN 'padded' ELSE 'quarantined' END AS action
FROM records WHERE record_fields <> header_fields"""

SANITIZE_COLUMNS = (
    f"{PARSED_FILES} SELECT file_id, position, header, column_name FROM headers"
)

VALIDATE_HEADERS = f"{PARSED_FILES} SELECT * FROM problems"

FILE_SCHEMA_DRIFT = f"""{PARSED_FILES}
SELECT column_name, kind, count(*) AS files, min(file_id) AS first_file_id,
    count(*) OVER (PARTITION BY column_name) > 1 AS drifts
FROM (SELECT file_id, column_name, {INFERRED_KIND} AS kind FROM file_cells GROUP BY 1, 2)
GROUP BY 1, 2"""
