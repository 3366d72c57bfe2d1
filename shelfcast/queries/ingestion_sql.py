"""DuckDB reference SQL for the queries in `ingestion`."""


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_decimal_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_iso_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d?-\d\d?')
        THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"""


_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_PARSED_FILES_CTES = rf"""
    WITH texts AS (
        SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM demand_files
    ), lines AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM texts
    ), split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) END AS fields
        FROM lines
    ), files AS (
        SELECT f.file_id, file_name, fields AS header,
            row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, f.file_id DESC) = 1 AS counts,
            CASE WHEN coalesce(content, '') = '' THEN 'no_content'
                WHEN list_sort(list_filter(fields, lambda name: name IN ('Date', 'ship-state', 'SKU', 'Qty')))
                    = ['Date', 'Qty', 'SKU', 'ship-state'] THEN 'loaded'
                ELSE 'bad_header' END AS status
        FROM demand_files f LEFT JOIN split_lines l ON l.file_id = f.file_id AND line_no = 1
    ), records AS (
        SELECT *, coalesce(len(fields) = len(header), false) AS accepted
        FROM files JOIN split_lines USING (file_id)
        WHERE status = 'loaded' AND line_no > 1 AND line <> ''
    )
"""

INGEST_DEMAND_FILES = f"""
    {_PARSED_FILES_CTES}
    SELECT file_name, line_no,
        nullif(fields[list_position(header, 'Date')], '') AS sale_date,
        nullif(fields[list_position(header, 'ship-state')], '') AS ship_state,
        nullif(fields[list_position(header, 'SKU')], '') AS sku,
        nullif(fields[list_position(header, 'Qty')], '') AS qty
    FROM records WHERE counts AND accepted
"""

LANDING_FILE_REPORT = f"""
    {_PARSED_FILES_CTES}
    SELECT f.file_id, f.file_name, CASE WHEN f.counts THEN f.status ELSE 'superseded' END AS status,
        count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected
    FROM files f LEFT JOIN records r ON r.file_id = f.file_id AND r.counts
    GROUP BY ALL
"""

INFER_FILE_SCHEMAS = rf"""
    {_PARSED_FILES_CTES}, headings AS (
        SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
        FROM files WHERE status = 'loaded'
    ), cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS cell FROM records WHERE accepted
    )
    SELECT file_id, (place - 1)::INT AS "position", column_name,
        CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count({parse_iso_date_sql("cell")}) = count(cell) THEN 'date'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d{{1,18}}')) THEN 'bigint'
            WHEN count({parse_decimal_sql("cell")}) = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(cell) AS n_values
    FROM headings LEFT JOIN (FROM cells WHERE cell <> '') USING (file_id, place)
    GROUP BY file_id, place, column_name
"""


def parsed_lines_sql(source: str) -> str:
    return rf"""
        SELECT *,
            coalesce({parse_iso_date_sql("sale_date")}, CASE WHEN regexp_full_match(sale_date, '\d\d?/\d\d?/\d\d\d\d')
                THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END) AS date,
            coalesce(nullif({trim_sql("ship_state")}, ''), 'UNKNOWN') AS store_id,
            coalesce(nullif({trim_sql("sku")}, ''), 'UNKNOWN') AS item_id,
            {parse_decimal_sql(trim_sql("qty"))} AS quantity
        FROM {source}
    """


def clean_lines_sql(source: str = "raw_demand") -> str:
    return f"SELECT * FROM ({parsed_lines_sql(source)}) WHERE date IS NOT NULL"


CLEAN_DEMAND_ROWS = f"SELECT order_id, date, store_id, item_id, quantity AS qty FROM ({clean_lines_sql()})"

RAW_QUALITY_REPORT = f"""
    SELECT loaded_at::DATE AS load_day, count(*) AS n_rows,
        count(*) FILTER (sale_date IS NULL) AS n_null_date,
        count(sale_date) - count(date) AS n_bad_date,
        count(date) AS n_kept,
        count(date) FILTER (coalesce({trim_sql("ship_state")}, '') = '') AS n_blank_store,
        count(date) FILTER (coalesce({trim_sql("sku")}, '') = '') AS n_blank_item,
        count(date) FILTER (quantity IS NULL) AS n_bad_qty,
        count(*) FILTER (loaded_at::DATE - date > 2) AS n_late,
        count(*) - count(DISTINCT (order_id, sale_date, ship_state, sku, qty, loaded_at)) AS n_repeats
    FROM ({parsed_lines_sql("raw_demand")})
    GROUP BY 1
"""

LOAD_DELAY_PROFILE = f"""
    SELECT DISTINCT month_start, delay, count(*) OVER (PARTITION BY month_start, delay) AS n_lines,
        cume_dist() OVER (PARTITION BY month_start ORDER BY delay) AS known_share
    FROM (
        SELECT date_trunc('month', date)::DATE AS month_start, (loaded_at::DATE - date)::INT AS delay
        FROM ({clean_lines_sql()})
    )
"""

KEY_SPELLING_VARIANTS = f"""
    WITH lines AS ({clean_lines_sql()}), ids AS (
        SELECT 'store' AS kind, store_id AS id, count(*) AS n_rows FROM lines GROUP BY ALL
        UNION ALL SELECT 'item', item_id, count(*) FROM lines GROUP BY ALL
    )
    SELECT kind, id, lower(id) AS folded,
        first_value(id) OVER (PARTITION BY kind, lower(id) ORDER BY n_rows DESC, id) AS main_id, n_rows
    FROM ids
    QUALIFY count(*) OVER (PARTITION BY kind, lower(id)) > 1
"""
