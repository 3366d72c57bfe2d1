"""DuckDB reference SQL for the queries in `evaluation`."""

from shelfcast.operators.run_metrics import SECTIONS
from shelfcast.queries.datasets_sql import SPLIT_HISTORY
from shelfcast.queries.demand_sql import DAILY_DEMAND
from shelfcast.schema import LAG_FEATURES, ROLLING_MEAN_FEATURES

POINT_METRICS = """
    avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
    avg(2 * abs(y_true - y_pred) / greatest(abs(y_true) + abs(y_pred), 1e-8)) AS smape
"""
_COVERAGE = "avg((y_true BETWEEN y_lo AND y_hi)::INT) AS coverage"

FORECAST_METRICS = f"""
    SELECT run_id, count(*) AS n, {POINT_METRICS}, {_COVERAGE}, avg(y_hi - y_lo) AS avg_interval_width
    FROM run_predictions GROUP BY run_id
"""

PUBLISH_RUN_OUTPUTS = f"""
    SELECT run_id, 'runs/' || run_id || '/train/predictions.csv' AS predictions_path,
        'runs/' || run_id || '/train/metrics.json' AS metrics_path,
        count(*) AS n_rows, count(DISTINCT (store_id, item_id)) AS n_series, sum(y_pred) AS total_y_pred,
        {POINT_METRICS}, {_COVERAGE}, avg(y_hi - y_lo) AS avg_interval_width
    FROM run_predictions GROUP BY run_id
"""

BASELINE_FORECAST_ERRORS = f"""
    SELECT split, forecaster, count(*) AS n, {POINT_METRICS}
    FROM (SELECT *, y AS y_true, 0e0 AS zero FROM ({SPLIT_HISTORY}))
    UNPIVOT (y_pred FOR forecaster IN (zero, {", ".join([*LAG_FEATURES, *ROLLING_MEAN_FEATURES])}))
    GROUP BY ALL
"""

METRICS_BY_SEGMENT = f"""
    SELECT run_id, dimension, segment, count(*) AS n, {POINT_METRICS}, avg(y_pred - y_true) AS bias, {_COVERAGE}
    FROM (
        SELECT *, unnest(['store', 'item', 'dow', 'demand']) AS dimension,
            unnest([store_id, item_id, (dayofweek(date) + 1)::VARCHAR, if(y_true = 0, 'zero', 'nonzero')]) AS segment
        FROM run_predictions
    )
    GROUP BY ALL
"""

WEEKLY_ROLLUP_ACCURACY = """
    SELECT run_id, level, count(*) AS n, avg(abs(y_pred - y_true)) AS mae, avg(y_pred - y_true) AS bias,
        sum(abs(y_pred - y_true)) / nullif(sum(abs(y_true)), 0) AS wape
    FROM (
        SELECT run_id, level, sum(y_true) AS y_true, sum(y_pred) AS y_pred
        FROM (
            SELECT *, unnest(['series', 'store', 'item', 'all']) AS level,
                unnest([[store_id, item_id], [store_id], [item_id], []]) AS ids
            FROM run_predictions
        )
        GROUP BY run_id, level, ids, date - dayofweek(date)::INT
    )
    GROUP BY run_id, level
"""

WORST_SERIES = """
    SELECT run_id,
        (row_number() OVER (
            PARTITION BY run_id ORDER BY round(total_abs_error, 9) DESC, store_id, item_id
        ))::INT AS "position",
        store_id, item_id, n, total_abs_error,
        total_abs_error / nullif(sum(total_abs_error) OVER (PARTITION BY run_id), 0) AS error_share, n_under, n_over
    FROM (
        SELECT run_id, store_id, item_id, count(*) AS n, sum(abs(y_true - y_pred)) AS total_abs_error,
            count(*) FILTER (y_true > y_hi) AS n_under, count(*) FILTER (y_true < y_lo) AS n_over
        FROM run_predictions GROUP BY ALL
    )
    QUALIFY "position" <= 20
"""

RUN_COMPARISON = """
    WITH outcomes AS (
        SELECT *, abs(y_true - y_pred) AS miss, (y_true BETWEEN y_lo AND y_hi)::INT AS hit FROM run_predictions
    )
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared, avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
        avg(a.hit) AS coverage_a, avg(b.hit) AS coverage_b, count(*) FILTER (a.miss < b.miss) AS n_a_better,
        count(*) FILTER (b.miss < a.miss) AS n_b_better, count(*) FILTER (a.miss = b.miss) AS n_tied
    FROM outcomes a JOIN outcomes b USING (date, store_id, item_id)
    WHERE a.run_id < b.run_id GROUP BY ALL
"""


def _extract_metric_sql(section: str, name: str, data_type: str) -> str:
    json_path = f"'$.{section}.{name}'"
    if data_type == "string":
        return f"json_extract_string(report, {json_path}) AS {name}"
    return f"""CASE WHEN json_type(report, {json_path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(report, {json_path}) AS {data_type}) END AS {name}"""


SCRAPE_RUN_METRICS = f"""
    WITH reports AS (
        SELECT job_id, count(DISTINCT line_no) AS n_reports, arg_max(message[14:], line_no) AS report
        FROM trainer_logs
        WHERE starts_with(message, 'METRICS_JSON=') AND json_type(TRY_CAST(message[14:] AS JSON)) = 'OBJECT'
        GROUP BY job_id
    )
    SELECT job_id, coalesce(n_reports, 0) AS n_reports,
        {", ".join(_extract_metric_sql(section, *field) for section, fields in SECTIONS.items() for field in fields.items())},
        json_extract_string(report, '$.data_source') AS data_source
    FROM (SELECT DISTINCT job_id FROM trainer_logs) LEFT JOIN reports USING (job_id)
"""

VALID_FORECASTS = """
    SELECT DISTINCT * REPLACE (if(isfinite(y_lo), y_lo, NULL) AS y_lo, if(isfinite(y_hi), y_hi, NULL) AS y_hi)
    FROM forecast_log WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(y_pred)
"""

LATEST_FORECASTS = f"""
    SELECT date, store_id, item_id, forecast_id, y_pred, y_lo, y_hi,
        count(*) OVER (PARTITION BY date, store_id, item_id) AS n_versions
    FROM ({VALID_FORECASTS})
    QUALIFY row_number() OVER (PARTITION BY date, store_id, item_id ORDER BY issued_at DESC, forecast_id DESC) = 1
"""

FORECASTS_WITH_ACTUALS = f"""
    WITH daily AS ({DAILY_DEMAND})
    SELECT *, coalesce(y, 0) AS y_true,
        CASE WHEN y_lo + y_hi IS NOT NULL THEN coalesce(y, 0) BETWEEN y_lo AND y_hi END AS covered
    FROM ({VALID_FORECASTS}) LEFT JOIN daily USING (date, store_id, item_id)
    WHERE date <= (SELECT max(date) FROM daily)
"""

LIVE_ACCURACY_BY_HORIZON = f"""
    SELECT (date - issued_at::DATE)::INT AS horizon, count(*) AS n, avg(abs(y_pred - y_true)) AS mae,
        sqrt(avg((y_pred - y_true) ^ 2)) AS rmse, avg(y_pred - y_true) AS bias,
        count(covered) AS n_intervals, avg(covered::INT) AS coverage
    FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY 1
"""

SAFETY_STOCK_LEVELS = f"""
    SELECT store_id, item_id, count(*) AS n_days, sum(if(y_pred > 0, y_pred, 0)) AS expected_demand,
        sum(if(y_hi > y_pred, y_hi - y_pred, 0)) AS safety_stock, expected_demand + safety_stock AS stock_level,
        count(y_hi) = 7 AS complete
    FROM ({LATEST_FORECASTS})
    WHERE date - (SELECT max(issued_at)::DATE FROM forecast_log) BETWEEN 1 AND 7
    GROUP BY store_id, item_id
"""

STOCK_SERVICE_LEVELS = f"""
    SELECT store_id, count(*) AS n, count(*) FILTER (demand > stock) AS n_stockouts,
        sum(least(stock, demand)) / nullif(sum(demand), 0) AS fill_rate,
        sum(greatest(demand - stock, 0)) AS units_short, sum(greatest(stock - demand, 0)) AS units_left
    FROM (
        SELECT store_id, greatest(ceil(coalesce(y_hi, y_pred)), 0) AS stock, greatest(y_true, 0) AS demand
        FROM ({FORECASTS_WITH_ACTUALS}) SEMI JOIN ({LATEST_FORECASTS}) USING (forecast_id)
    )
    GROUP BY store_id
"""
