"""DuckDB reference SQL for the queries in `drift`."""

from shelfcast.queries.datasets_sql import FEATURE_MATRIX
from shelfcast.queries.features_sql import FEATURES_DEMAND_DAILY
from shelfcast.queries.models_sql import predictions_sql
from shelfcast.queries.requests_sql import PARSE_REQUEST_INSTANCES
from shelfcast.schema import MODEL_INPUTS

_MONITORED_FEATURES = "lag_1, lag_7, roll_mean_7"


def _unpivot_sql(source_sql: str, features: str) -> str:
    return f"FROM ({source_sql}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({features}))"


def _drift_ctes(
    baseline: str,
    current: str,
    period: str,
    scope: str = "0",
    features: str = _MONITORED_FEATURES,
) -> str:
    """Build the CTEs that compute the Jensen-Shannon divergence between `baseline` and `current`.

    `terms` has one row per scope, period, feature and bin; `verdicts` sums over the bins and flags drift.
    """
    bin_expr = "CASE WHEN hi > lo THEN least(greatest(floor(10 * (x - lo) / (hi - lo) + 1e-9), 0), 9) ELSE 0 END::INT"
    return f"""
        WITH old AS (
            SELECT {scope} AS scope, feature, x {_unpivot_sql(baseline, features)}
        ), fresh AS MATERIALIZED (
            SELECT {scope} AS scope, {period} AS period, feature, x {_unpivot_sql(current, features)} WHERE x IS NOT NULL
        ), ranges AS (
            SELECT scope, feature, min(x) AS lo, max(x) AS hi, count(*) AS n_old, avg(x) AS old_mean
            FROM old GROUP BY ALL
        ), old_bins AS (
            SELECT scope, feature, {bin_expr} AS bin, count(*) AS in_old
            FROM old JOIN ranges USING (scope, feature) GROUP BY ALL
        ), fresh_bins AS (
            SELECT scope, period, feature, {bin_expr} AS bin, count(*) AS in_fresh
            FROM fresh JOIN ranges USING (scope, feature) GROUP BY ALL
        ), shares AS (
            SELECT *, coalesce(in_old, 0) / n_old AS p, coalesce(in_fresh, 0) / n AS c
            FROM (
                SELECT scope, period, feature, count(*) AS n, avg(x) AS mean, unnest(range(10))::INT AS bin
                FROM fresh GROUP BY scope, period, feature
            )
            LEFT JOIN ranges USING (scope, feature)
            LEFT JOIN old_bins USING (scope, feature, bin)
            LEFT JOIN fresh_bins USING (scope, period, feature, bin)
        ), terms AS (
            SELECT *, (if(p = 0, 0, p * log2(2 * p / (p + c))) + if(c = 0, 0, c * log2(2 * c / (p + c)))) / 2 AS term
            FROM shares
        ), verdicts AS (
            SELECT scope, period, feature, coalesce(n_old, 0) AS n_baseline, old_mean, n, mean,
                sum(term) AS jsd, sum(term) > 0.05 AS drifted
            FROM terms GROUP BY ALL
        )
    """


EXPORT_DRIFT_BASELINE = f"""
    SELECT feature, count(*) AS n, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, avg((x = 0)::INT) AS zero_share
    {_unpivot_sql("FROM feature_history", _MONITORED_FEATURES)} GROUP BY feature
"""

_DAILY_DRIFT_CTES = _drift_ctes("FROM feature_history", PARSE_REQUEST_INSTANCES, "day")

DRIFT_MONITOR_DAILY = (
    f"{_DAILY_DRIFT_CTES} SELECT period AS day, feature, n, jsd, drifted FROM verdicts"
)

DRIFT_HISTOGRAMS = f"""
    {_DAILY_DRIFT_CTES}
    SELECT period AS day, feature, bin, lo + bin * (hi - lo) / 10 AS bin_start, coalesce(in_old, 0) AS n_baseline,
        coalesce(in_fresh, 0) AS n_current, term AS contribution
    FROM terms JOIN verdicts USING (period, feature) WHERE drifted
"""

DRIFT_REPORT = f"""
    {_drift_ctes("FROM feature_history", FEATURES_DEMAND_DAILY, "0")}
    SELECT feature, n_baseline, n AS n_current, old_mean AS baseline_mean, mean AS current_mean, jsd, drifted
    FROM verdicts
"""

DRIFT_BY_STORE = f"""
    {_drift_ctes("FROM feature_history", FEATURES_DEMAND_DAILY, "date_trunc('month', date)::DATE", "store_id")}
    SELECT scope AS store_id, period AS month_start, feature, n_baseline, n AS n_current, jsd, drifted FROM verdicts
"""

REQUEST_FEATURE_HEALTH = f"""
    WITH ranges AS (
        SELECT feature, min(x) AS lo, max(x) AS hi {_unpivot_sql(FEATURE_MATRIX, ", ".join(MODEL_INPUTS))} GROUP BY feature
    )
    SELECT day, feature, count(*) AS n, count(*) - count(x) AS n_missing, count(*) FILTER (x < lo - 1e-9) AS n_below,
        count(*) FILTER (x > hi + 1e-9) AS n_above, min(x) AS min_value, max(x) AS max_value
    FROM ({_unpivot_sql(PARSE_REQUEST_INSTANCES, ", ".join(MODEL_INPUTS))}) JOIN ranges USING (feature)
    GROUP BY day, feature
"""

PREDICTION_DRIFT_DAILY = f"""
    {_drift_ctes(predictions_sql(FEATURE_MATRIX), predictions_sql(PARSE_REQUEST_INSTANCES), "day", features="y_pred")}
    SELECT period AS day, n, mean AS mean_prediction, jsd, drifted FROM verdicts
"""
