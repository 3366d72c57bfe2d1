"""Column names and schemas shared across jobs.

A *series* is the daily demand `y` for one item in one store.
"""

SERIES_KEY = ["store_id", "item_id"]
SERIES_DAY_KEY = ["date", *SERIES_KEY]

# Model input features, in training order. Saved models and scoring requests rely on these names and this order.
MODEL_INPUTS = [
    "store_id_enc",
    "item_id_enc",
    "dow",
    "week",
    "month",
    "quarter",
    "year",
    "sin_doy",
    "cos_doy",
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "roll_mean_7",
    "roll_mean_14",
    "roll_mean_28",
    "roll_std_28",
]

LAG_DAYS = (1, 7, 14, 28)
ROLLING_MEAN_DAYS = (7, 14, 28)
# Lookback window of a feature row, and therefore the warm-up period of a new series.
HISTORY_DAYS = 28

ID_CODE_COLUMNS = ["store_id_enc", "item_id_enc"]
CALENDAR_PARTS = ["dow", "week", "month", "quarter", "year"]
CALENDAR_FEATURES = [*CALENDAR_PARTS, "sin_doy", "cos_doy"]
LAG_FEATURES = [f"lag_{days}" for days in LAG_DAYS]
ROLLING_MEAN_FEATURES = [f"roll_mean_{days}" for days in ROLLING_MEAN_DAYS]
ROLLING_STD_FEATURE = f"roll_std_{HISTORY_DAYS}"
ROLLING_FEATURES = [*ROLLING_MEAN_FEATURES, ROLLING_STD_FEATURE]
HISTORY_FEATURES = [*LAG_FEATURES, *ROLLING_FEATURES]

FEATURE_COLUMNS = [*SERIES_DAY_KEY, "y", *CALENDAR_FEATURES, *HISTORY_FEATURES]
PREDICTION_COLUMNS = [*SERIES_DAY_KEY, "y_true", "y_pred", "y_lo", "y_hi"]


def ddl(columns: list[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share one data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


SERIES_DAY_SCHEMA = "date date, store_id string, item_id string"
FEATURE_SCHEMA = (
    f"{SERIES_DAY_SCHEMA}, y double, {ddl(CALENDAR_PARTS, 'bigint')}, "
    f"sin_doy double, cos_doy double, {ddl(HISTORY_FEATURES, 'double')}"
)
PREDICTION_SCHEMA = (
    f"{SERIES_DAY_SCHEMA}, y_true double, y_pred double, y_lo double, y_hi double"
)

# Maps the order system's CSV headers to raw table column names.
ORDER_FILE_HEADER_MAP = {
    "Date": "sale_date",
    "ship-state": "ship_state",
    "SKU": "sku",
    "Qty": "qty",
}
