"""DuckDB reference queries for :mod:`starloom.jobs.feeds`, excluding ids that depend on arrival order."""

from starloom.jobs import common_sql as sql
from starloom.jobs.common_sql import KEY, FK_ATTRIBUTES, STORED_IDS, UPDATES
from starloom.jobs.csv_files_sql import PARSED_FILES
from starloom.jobs.merging_sql import INCOMING_LIST_VALUES

STREAM_CSV_FOLDER = f"""{PARSED_FILES}
SELECT *, records - loaded AS quarantined FROM (
    SELECT file_id, CASE WHEN file_id IN (SELECT file_id FROM problems) THEN 'rejected' ELSE 'loaded' END AS status,
        (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS records,
        (SELECT count(*) FROM accepted a WHERE a.file_id = f.file_id) AS loaded
    FROM catalog_files f)"""

DISTINCT_UPDATE_ROWS = f"SELECT * FROM {UPDATES}"

UPSERTED_DIMENSIONS = f"""
SELECT attribute, value, id AS stored_id, len(embedding)::INTEGER AS embedding_size FROM stored_values
UNION ALL SELECT DISTINCT attribute, value, NULL, 384
FROM {sql.tokens(UPDATES)} ANTI JOIN stored_values USING (attribute, value)"""

STREAM_PRODUCT_DATA = f"""
SELECT row_no AS first_row_no, variant_rows, {KEY}, product_name, {", ".join((*sql.ATTRIBUTES, *sql.SIZE_COLUMNS))}
FROM {sql.product_table(UPDATES)}
JOIN (SELECT min(row_no) AS row_no, count(*) AS variant_rows FROM {UPDATES} GROUP BY {KEY}) USING (row_no)"""

STREAM_FOREIGN_KEYS = f"""
SELECT product_key, attribute, value, row_no, stored_value_id
FROM (SELECT {sql.strip(KEY)} AS product_key, attribute, {sql.strip("cell")} AS value, row_no
    FROM {sql.cells(UPDATES, FK_ATTRIBUTES)} WHERE NOT {sql.is_placeholder(KEY)} AND NOT {sql.is_placeholder("cell")}
    QUALIFY row_number() OVER (
        PARTITION BY product_key, attribute ORDER BY exported_at DESC NULLS LAST, row_no DESC) = 1)
LEFT JOIN {STORED_IDS} USING (attribute, value)"""

STREAM_BRIDGE_PAIRS = f"""
SELECT DISTINCT product_key, attribute, value, stored_value_id
FROM {INCOMING_LIST_VALUES} LEFT JOIN {STORED_IDS} USING (attribute, value)
WHERE attribute NOT IN ({sql.string_literals(FK_ATTRIBUTES)})"""

STREAM_LOAD_COUNTS = f"""
WITH days AS (
    SELECT row_no, batch_no, {sql.null_if_placeholder(KEY)} AS product_key,
        coalesce(strftime(make_timestamp(epoch_us(exported_at)), '%Y-%m-%d'), 'unknown') AS export_day
    FROM catalog_updates)
SELECT export_day, count(*) AS delivered_rows, count(DISTINCT row_no) AS distinct_rows,
    count(DISTINCT row_no) FILTER (product_key IS NULL) AS unlinkable_rows, count(DISTINCT product_key) AS products,
    count(DISTINCT row_no) FILTER (batch_no > on_time) AS late_rows
FROM (SELECT *, min(batch_no) OVER (PARTITION BY export_day) AS on_time FROM days) GROUP BY 1"""
