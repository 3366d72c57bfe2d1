"""DuckDB reference SQL for the queries in `features`."""

from shelfcast.queries.demand_sql import DAILY_DEMAND, daily_totals, dense_series_sql
from shelfcast.queries.ingestion_sql import INGEST_DEMAND_FILES, clean_lines_sql
from shelfcast.schema import (
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    LAG_DAYS,
    ROLLING_MEAN_DAYS,
)

_CALENDAR_FEATURES_SQL = """
    dayofweek(date) + 1 AS dow, strftime(date, '%U')::BIGINT AS week, month(date) AS month,
    quarter(date) AS quarter, year(date) AS year,
    sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy
"""


def _history_features_sql(daily_sql: str) -> str:
    lag_exprs = ", ".join(f"past[-{days}] AS lag_{days}" for days in LAG_DAYS)
    mean_exprs = ", ".join(
        f"list_avg(past[-{days}:]) AS roll_mean_{days}" for days in ROLLING_MEAN_DAYS
    )
    return f"""
        SELECT date, store_id, item_id, y, {lag_exprs}, {mean_exprs}, list_stddev_samp(past) AS roll_std_28
        FROM (
            SELECT *, list(y) OVER (
                PARTITION BY store_id, item_id ORDER BY date ROWS 28 PRECEDING EXCLUDE CURRENT ROW
            ) AS past
            FROM ({dense_series_sql(daily_sql)})
        )
    """


def _feature_rows_sql(daily_sql: str) -> str:
    return f"""
        SELECT date, store_id, item_id, y, {_CALENDAR_FEATURES_SQL}, {", ".join(HISTORY_FEATURES)}
        FROM ({_history_features_sql(daily_sql)}) WHERE lag_28 IS NOT NULL
    """


def _columns_differ_sql(left_alias: str, right_alias: str, columns: list[str]) -> str:
    return " OR ".join(
        f"abs({left_alias}.{column} - {right_alias}.{column}) > 1e-6"
        for column in columns
    )


LAG_ROLLING_FEATURES = _history_features_sql(DAILY_DEMAND)

FEATURES_DEMAND_DAILY = _feature_rows_sql(DAILY_DEMAND)

_EARLIER_LOADS = "(FROM raw_demand WHERE loaded_at::DATE < (SELECT max(loaded_at)::DATE - 6 FROM raw_demand))"

INCREMENTAL_FEATURE_REFRESH = f"""
    SELECT fresh.*, CASE WHEN stale.y IS NULL THEN 'insert' ELSE 'update' END AS change
    FROM ({FEATURES_DEMAND_DAILY}) fresh
    LEFT JOIN ({_feature_rows_sql(daily_totals(_EARLIER_LOADS))}) stale USING (date, store_id, item_id)
    WHERE stale.y IS NULL OR {_columns_differ_sql("fresh", "stale", ["y", *HISTORY_FEATURES])}
"""


def _union_delivered_lines_sql(files_table: str) -> str:
    columns = "sale_date, ship_state, sku, qty"
    ingest_sql = INGEST_DEMAND_FILES.replace("demand_files", files_table)
    return f"(SELECT {columns} FROM raw_demand UNION ALL SELECT {columns} FROM ({ingest_sql}))"


def _changed_rows_sql(refresh_no: int, old_table: str, new_table: str) -> str:
    return f"""
        SELECT {refresh_no} AS refresh_no, fresh.*, if(stale.y IS NULL, 'insert', 'update') AS change
        FROM {new_table} fresh LEFT JOIN {old_table} stale USING (date, store_id, item_id)
        WHERE stale.y IS NULL OR {_columns_differ_sql("fresh", "stale", ["y", *HISTORY_FEATURES])}
        UNION ALL
        SELECT {refresh_no}, *, 'delete' FROM {old_table} ANTI JOIN {new_table} USING (date, store_id, item_id)
    """


_RAW_WITH_DELIVERIES = _union_delivered_lines_sql("demand_files")
_RAW_WITH_CORRECTIONS = _union_delivered_lines_sql(
    "(FROM demand_files UNION ALL FROM file_corrections)"
)

INCREMENTAL_REFRESH_FROM_FILES = f"""
    WITH loaded AS MATERIALIZED ({FEATURES_DEMAND_DAILY}),
        delivered AS MATERIALIZED ({_feature_rows_sql(daily_totals(_RAW_WITH_DELIVERIES))}),
        corrected AS MATERIALIZED ({_feature_rows_sql(daily_totals(_RAW_WITH_CORRECTIONS))})
    {_changed_rows_sql(1, "loaded", "delivered")} UNION ALL {_changed_rows_sql(2, "delivered", "corrected")}
"""

LOAD_WAREHOUSE_TABLES = f"""
    SELECT date, count(*) - count(y) AS n_lines, coalesce(sum(quantity), 0) AS total_qty, count(y) AS n_feature_rows,
        coalesce(sum(y), 0) AS total_y, coalesce(sum(roll_mean_28), 0) AS total_roll_mean_28
    FROM (FROM ({clean_lines_sql(_RAW_WITH_DELIVERIES)}) UNION ALL BY NAME FROM ({_feature_rows_sql(daily_totals(_RAW_WITH_DELIVERIES))}))
    GROUP BY date
"""

BACKFILL_FEATURE_DATES = f"""
    SELECT * FROM ({FEATURES_DEMAND_DAILY})
    WHERE date_diff('month', date, (SELECT max(date) FROM ({clean_lines_sql()}))) = 1
"""

POINT_IN_TIME_FEATURES = f"""
    WITH known AS (
        SELECT date + days::INT AS date, store_id, item_id,
            sum(quantity) FILTER (days = 1) AS day_1, sum(quantity) FILTER (days = 7) AS day_7, sum(quantity) AS total
        FROM (SELECT *, unnest(range(1, 8)) AS days FROM ({clean_lines_sql()})) l
        WHERE loaded_at < l.date + days::INT
        GROUP BY 1, 2, 3
    )
    SELECT date, store_id, item_id, lag_1, lag_7, roll_mean_7, coalesce(day_1, 0) AS known_lag_1,
        coalesce(day_7, 0) AS known_lag_7, coalesce(total, 0) / 7 AS known_roll_mean_7
    FROM ({FEATURES_DEMAND_DAILY}) LEFT JOIN known USING (date, store_id, item_id)
"""

_DEMAND_WITH_NEXT_DAY = f"""
    WITH daily AS ({DAILY_DEMAND})
    SELECT * FROM daily UNION ALL SELECT DISTINCT (SELECT max(date) + 1 FROM daily), store_id, item_id, 0 FROM daily
"""

NEXT_DAY_FEATURES = f"SELECT * EXCLUDE (y) FROM ({_feature_rows_sql(_DEMAND_WITH_NEXT_DAY)}) QUALIFY date = max(date) OVER ()"

_STORED_LAGS = ", ".join(
    f"max(p.y) FILTER (h.date - p.date = {days}) AS lag_{days}" for days in LAG_DAYS
)
_STORED_MEANS = ", ".join(
    f"""CASE WHEN count(*) FILTER (h.date - p.date <= {days}) = {days}
        THEN avg(p.y) FILTER (h.date - p.date <= {days}) END AS roll_mean_{days}"""
    for days in ROLLING_MEAN_DAYS
)

FEATURE_TABLE_AUDIT = f"""
    WITH recomputed AS (
        SELECT h.date, h.store_id, h.item_id, {_STORED_LAGS}, {_STORED_MEANS},
            CASE WHEN count(p.y) = 28 THEN stddev_samp(p.y) END AS roll_std_28
        FROM feature_history h LEFT JOIN feature_history p
            ON p.store_id = h.store_id AND p.item_id = h.item_id AND p.date BETWEEN h.date - 28 AND h.date - 1
        GROUP BY h.date, h.store_id, h.item_id
    ), counts AS (
        SELECT store_id, item_id, count(*) AS n_rows, max(date) - min(date) + 1 - count(*) AS n_missing_days,
            count(*) FILTER ({_columns_differ_sql("h", "r", CALENDAR_FEATURES)}) AS n_bad_calendar,
            count(*) FILTER ({_columns_differ_sql("h", "r", HISTORY_FEATURES[: len(LAG_DAYS)])}) AS n_bad_lag,
            count(*) FILTER ({_columns_differ_sql("h", "r", HISTORY_FEATURES[len(LAG_DAYS) :])}) AS n_bad_rolling
        FROM feature_history h JOIN (SELECT *, {_CALENDAR_FEATURES_SQL} FROM recomputed) r USING (date, store_id, item_id)
        GROUP BY store_id, item_id
    )
    SELECT *, n_missing_days + n_bad_calendar + n_bad_lag + n_bad_rolling = 0 AS ok FROM counts
"""

EXPORT_FEATURE_SHARDS = """
    SELECT date, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores, count(DISTINCT item_id) AS n_items,
        sum(y) AS total_y
    FROM feature_history GROUP BY date
"""
