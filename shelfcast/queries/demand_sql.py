"""DuckDB reference SQL for the queries in `demand`."""

from shelfcast.queries.ingestion_sql import clean_lines_sql


def daily_totals(source: str = "raw_demand") -> str:
    return f"""
        SELECT date, store_id, item_id, sum(coalesce(quantity, 0)) AS y, count(*) AS n_lines
        FROM ({clean_lines_sql(source)}) GROUP BY ALL
    """


def dense_series_sql(daily_sql: str) -> str:
    return f"""
        WITH sales AS ({daily_sql}), calendar AS (
            SELECT store_id, item_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
            FROM sales GROUP BY store_id, item_id
        )
        SELECT date, store_id, item_id, coalesce(sales.y, 0) AS y, sales.y IS NULL AS filled
        FROM calendar LEFT JOIN sales USING (date, store_id, item_id)
    """


DAILY_DEMAND = f"SELECT date, store_id, item_id, y FROM ({daily_totals()})"

TYPED_DAILY_DEMAND = """
    SELECT l_shipdate::DATE AS date,
        coalesce(l_suppkey::VARCHAR, 'UNKNOWN') AS store_id,
        coalesce(l_partkey::VARCHAR, 'UNKNOWN') AS item_id,
        sum(CASE WHEN isfinite(l_quantity) THEN l_quantity ELSE 0 END) AS y
    FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY ALL
"""

DENSE_DAILY_SERIES = dense_series_sql(DAILY_DEMAND)

SERIES_BOUNDS = f"""
    SELECT store_id, item_id, min(date) AS min_date, max(date) AS max_date, count(*) AS n_days,
        count(*) FILTER (y > 0) AS n_selling_days, sum(y) AS total_y, greatest(count(*) - 28, 0) AS n_feature_rows
    FROM ({DENSE_DAILY_SERIES}) GROUP BY ALL
"""

DEMAND_PATTERNS = f"""
    SELECT store_id, item_id, count(size) AS n_selling_days, count(*) / nullif(count(size), 0) AS mean_interval,
        avg(size * size) / avg(size) ^ 2 - 1 AS size_cv2,
        CASE WHEN n_selling_days = 0 THEN 'no_sales'
            WHEN mean_interval > 1.32 THEN if(round(size_cv2, 9) > 0.49, 'lumpy', 'intermittent')
            ELSE if(round(size_cv2, 9) > 0.49, 'erratic', 'smooth') END AS pattern
    FROM (SELECT *, if(y > 0, y, NULL) AS size FROM ({DENSE_DAILY_SERIES})) GROUP BY store_id, item_id
"""

WEEKLY_DEMAND_TOTALS = f"""
    WITH weeks AS (
        SELECT CASE WHEN store_id IS NOT NULL THEN 'store' WHEN item_id IS NOT NULL THEN 'item' ELSE 'all' END AS level,
            coalesce(store_id, item_id, 'ALL') AS id, week_start, sum(y) AS total_y, count(DISTINCT series) AS n_series
        FROM (SELECT *, date - dayofweek(date)::INT AS week_start, [store_id, item_id] AS series FROM ({DAILY_DEMAND}))
        GROUP BY GROUPING SETS ((week_start, store_id), (week_start, item_id), (week_start))
    )
    SELECT w.*, w.total_y - coalesce(earlier.total_y, 0) AS change_y
    FROM weeks w LEFT JOIN weeks earlier
        ON earlier.level = w.level AND earlier.id = w.id AND earlier.week_start = w.week_start - 7
"""

MERGE_DAILY_DEMAND = f"""
    SELECT date, store_id, item_id, sum(coalesce(quantity, 0)) AS y, count(*) AS n_lines,
        max(loaded_at)::DATE AS last_load_day
    FROM ({clean_lines_sql()}) GROUP BY ALL
"""
