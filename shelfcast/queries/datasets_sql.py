"""DuckDB reference SQL for the queries in `datasets`."""

from shelfcast.queries.demand_sql import DAILY_DEMAND
from shelfcast.schema import CALENDAR_FEATURES, FEATURE_COLUMNS, HISTORY_FEATURES


def _first_dates_sql(source: str) -> str:
    return f"""
        SELECT 'store' AS kind, store_id AS id, min(date) AS first_date FROM {source} GROUP BY ALL
        UNION ALL SELECT 'item', item_id, min(date) FROM {source} GROUP BY ALL
    """


LOAD_FEATURES_LIMITED = f"""
    SELECT {", ".join(FEATURE_COLUMNS)} FROM feature_history ORDER BY date, store_id, item_id LIMIT 1000
"""

ID_CODE_TABLES = f"""
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY first_date, id) - 1 AS code
    FROM ({_first_dates_sql("feature_history")})
"""

EXTEND_ID_CODES = f"""
    SELECT kind, id,
        row_number() OVER (PARTITION BY kind ORDER BY known.code NULLS LAST, seen.first_date, id) - 1 AS code,
        known.code IS NULL AS is_new
    FROM ({ID_CODE_TABLES}) known FULL JOIN ({_first_dates_sql(f"({DAILY_DEMAND})")}) seen USING (kind, id)
"""

SPLIT_HISTORY = """
    SELECT * FROM feature_history JOIN (
        SELECT date, CASE WHEN place <= if(n < 10, n - 2, floor(n * 0.7e0)) THEN 'train'
            WHEN place <= if(n < 10, n - 1, floor(n * (0.7e0 + 0.15e0))) THEN 'cal' ELSE 'test' END AS split
        FROM (
            SELECT date, row_number() OVER (ORDER BY date) AS place, count(*) OVER () AS n
            FROM feature_history GROUP BY date
        )
    ) USING (date)
"""

DATE_SPLIT_SUMMARY = f"""
    SELECT split, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates, count(*) AS n_rows
    FROM ({SPLIT_HISTORY}) GROUP BY split
"""

FEATURE_MATRIX = f"""
    WITH codes AS ({ID_CODE_TABLES})
    SELECT date, store_id, item_id, split, y, s.code::DOUBLE AS store_id_enc, i.code::DOUBLE AS item_id_enc,
        {", ".join(f"{name}::DOUBLE AS {name}" for name in [*CALENDAR_FEATURES, *HISTORY_FEATURES])}
    FROM ({SPLIT_HISTORY})
    JOIN codes s ON s.kind = 'store' AND s.id = store_id
    JOIN codes i ON i.kind = 'item' AND i.id = item_id
"""
