"""DuckDB reference SQL for the queries in `intervals`."""

from shelfcast.queries.datasets_sql import SPLIT_HISTORY

BASELINE_CONFORMAL_RUN = f"""
    SELECT date, store_id, item_id, y AS y_true, roll_mean_28 AS y_pred,
        roll_mean_28 - q AS y_lo, roll_mean_28 + q AS y_hi
    FROM (
        SELECT *, quantile_cont(abs(y - roll_mean_28), 0.9) FILTER (split = 'cal') OVER () AS q FROM ({SPLIT_HISTORY})
    )
    WHERE split = 'test'
"""

CONFORMAL_QUANTILE = """
    SELECT run_id, count(*) AS n, quantile_cont(abs(y_true - y_pred), 0.9) AS q,
        list_sort(list(abs(y_true - y_pred)))[(9 * (count(*) + 1) + 9) // 10] AS q_corrected
    FROM run_predictions GROUP BY run_id
"""

_CALIBRATION_SPLIT_CTE = """
    WITH halves AS (
        SELECT *, abs(y_true - y_pred) AS residual,
            dense_rank() OVER (PARTITION BY run_id ORDER BY date)
                <= count(DISTINCT date) OVER (PARTITION BY run_id) // 2 AS calibrates
        FROM run_predictions
    ), runs AS (
        SELECT run_id, quantile_cont(residual, 0.9) AS run_q FROM halves WHERE calibrates GROUP BY run_id
    )
"""

CONFORMAL_INTERVALS = f"""
    {_CALIBRATION_SPLIT_CTE}
    SELECT run_id, date, store_id, item_id, y_true, y_pred, y_pred - run_q AS y_lo, y_pred + run_q AS y_hi,
        residual <= run_q + 1e-9 AS covered
    FROM halves JOIN runs USING (run_id) WHERE NOT calibrates
"""

CALIBRATION_CURVE = f"""
    {_CALIBRATION_SPLIT_CTE}, levels AS (
        SELECT run_id, count(*) AS n_cal, unnest([50, 70, 80, 90, 95, 99]) AS level_pct,
            unnest(quantile_cont(residual, [0.5, 0.7, 0.8, 0.9, 0.95, 0.99])) AS q
        FROM halves WHERE calibrates GROUP BY run_id
    )
    SELECT run_id, level_pct, n_cal, count(*) AS n_test, q, avg((residual <= q + 1e-9)::INT) AS coverage
    FROM halves JOIN levels USING (run_id) WHERE NOT calibrates GROUP BY ALL
"""

CONFORMAL_BY_STORE = f"""
    {_CALIBRATION_SPLIT_CTE}, stores AS (
        SELECT run_id, store_id, count(*) FILTER (calibrates) AS n_cal, run_q,
            if(n_cal < 30, run_q, quantile_cont(residual, 0.9) FILTER (calibrates)) AS q
        FROM halves JOIN runs USING (run_id) GROUP BY run_id, store_id, run_q
    )
    SELECT run_id, store_id, n_cal, count(*) AS n_test, q, n_cal < 30 AS pooled,
        avg((residual <= q + 1e-9)::INT) AS coverage, avg((residual <= run_q + 1e-9)::INT) AS pooled_coverage
    FROM halves JOIN stores USING (run_id, store_id) WHERE NOT calibrates GROUP BY ALL
"""

SCALED_CONFORMAL_INTERVALS = f"""
    {_CALIBRATION_SPLIT_CTE}, scaled AS (
        SELECT halves.*, 1 + coalesce(abs(roll_std_28), 0) AS scale
        FROM halves LEFT JOIN feature_history USING (date, store_id, item_id)
    ), widths AS (
        SELECT run_id, quantile_cont(residual / scale, 0.9) AS q FROM scaled WHERE calibrates GROUP BY run_id
    )
    SELECT run_id, date, store_id, item_id, y_true, y_pred, scale,
        y_pred - q * scale AS y_lo, y_pred + q * scale AS y_hi
    FROM scaled JOIN widths USING (run_id) WHERE NOT calibrates
"""

ROLLING_CONFORMAL_COVERAGE = """
    SELECT run_id, date, n_cal, count(*) AS n_rows, q, avg((abs(y_true - y_pred) <= q + 1e-9)::INT) AS coverage,
        avg((y_true BETWEEN y_lo AND y_hi)::INT) AS fixed_coverage
    FROM (
        SELECT *, count(*) OVER recent AS n_cal, quantile_cont(abs(y_true - y_pred), 0.9) OVER recent AS q
        FROM run_predictions
        WINDOW recent AS (
            PARTITION BY run_id ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
    )
    GROUP BY ALL
"""

ADAPTIVE_CONFORMAL = """
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY run_id, store_id, item_id ORDER BY date) AS step FROM run_predictions
    ), walk AS (
        SELECT run_id, store_id, item_id, step, (y_hi - y_lo) / 2 AS q FROM steps WHERE step = 1
        UNION ALL
        SELECT run_id, store_id, item_id, step + 1,
            if(abs(y_true - y_pred) <= q + 1e-9, greatest(q - 0.02, 0), q + 0.18)
        FROM walk JOIN steps USING (run_id, store_id, item_id, step)
    )
    SELECT run_id, date, store_id, item_id, q, y_pred - q AS y_lo, y_pred + q AS y_hi,
        abs(y_true - y_pred) <= q + 1e-9 AS covered
    FROM walk JOIN steps USING (run_id, store_id, item_id, step)
"""
