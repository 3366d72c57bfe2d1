"""DuckDB reference SQL for the final output tables of the queries in `streams`."""

from shelfcast.queries.demand_sql import daily_totals
from shelfcast.queries.drift_sql import DRIFT_MONITOR_DAILY
from shelfcast.queries.evaluation_sql import FORECASTS_WITH_ACTUALS
from shelfcast.queries.features_sql import FEATURES_DEMAND_DAILY
from shelfcast.queries.ingestion_sql import INGEST_DEMAND_FILES
from shelfcast.queries.models_sql import predictions_sql
from shelfcast.queries.requests_sql import PARSE_REQUEST_INSTANCES

STREAM_FILE_DAILY_TOTALS = daily_totals(f"({INGEST_DEMAND_FILES})")

STREAM_DAILY_DEMAND = daily_totals()

STREAM_LATEST_FEATURES = f"""
    SELECT * FROM ({FEATURES_DEMAND_DAILY}) QUALIFY date = max(date) OVER (PARTITION BY store_id, item_id)
"""

STREAM_SCORE_REQUESTS = f"""
    SELECT request_id, instance_no, day, model_version, y_pred AS prediction, lag_1, lag_7, roll_mean_7
    FROM ({predictions_sql(PARSE_REQUEST_INSTANCES)})
"""

STREAM_DRIFT_ALERTS = (
    f"SELECT day, feature, n, jsd FROM ({DRIFT_MONITOR_DAILY}) WHERE drifted"
)

STREAM_FORECAST_OUTCOMES = f"""
    SELECT forecast_id, date, store_id, item_id, y_pred, y_true, abs(y_true - y_pred) AS abs_error, covered
    FROM ({FORECASTS_WITH_ACTUALS})
"""
