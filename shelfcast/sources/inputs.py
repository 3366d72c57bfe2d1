"""Batch and streaming readers for the input tables. Timestamps have no time zone and are read without conversion."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import FEATURE_COLUMNS, PREDICTION_SCHEMA, SERIES_DAY_SCHEMA

_REQUEST_LOG_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
_DELIVERIES_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, content string"
)

INPUT_SCHEMAS = {
    "raw_demand": (
        "order_id bigint, sale_date string, ship_state string, sku string, qty string, loaded_at timestamp_ntz"
    ),
    "demand_files": _DELIVERIES_SCHEMA,
    "file_corrections": _DELIVERIES_SCHEMA,
    "run_predictions": f"run_id bigint, {PREDICTION_SCHEMA}",
    "forecast_log": (
        f"forecast_id bigint, issued_at timestamp_ntz, {SERIES_DAY_SCHEMA}, y_pred double, y_lo double, y_hi double"
    ),
    "predict_requests": _REQUEST_LOG_SCHEMA,
    "positional_requests": _REQUEST_LOG_SCHEMA,
    "model_trees": (
        "model_version bigint, tree_no bigint, nodes array<struct<feature string, threshold double, "
        "missing_left boolean, left_child int, right_child int, leaf_value double>>"
    ),
    "model_id_codes": "model_version bigint, kind string, id string, code bigint",
    "model_releases": "model_version bigint, released_at timestamp_ntz, q double",
    "trainer_logs": "job_id bigint, line_no bigint, logged_at timestamp_ntz, message string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `INPUT_SCHEMAS`."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feature table used for model training."""
    return select_feature_columns(
        spark.read.parquet(table_path(data_dir, "feature_history"))
    )


def select_feature_columns(df: DataFrame) -> DataFrame:
    """Select the feature table's columns by name, raising `ValueError` if any are missing."""
    if missing_columns := [name for name in FEATURE_COLUMNS if name not in df.columns]:
        raise ValueError(
            f"The feature table lacks these columns: {', '.join(missing_columns)}."
        )
    return df.selectExpr("cast(date as date) as date", *FEATURE_COLUMNS[1:])


def stream_files(
    spark: SparkSession, location: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from `location`, using the schema of `table_name`."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `INPUT_SCHEMAS` as a stream."""
    # The file stream source only accepts a single-file table if its path is a glob pattern.
    return stream_files(spark, table_path(data_dir, f"{{{table_name}}}"), table_name)


def read_source(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read files in any format that Spark supports, or a catalog table if the format is `table`."""
    if source_format == "table":
        return spark.table(location)
    options = (
        {"header": "true", "escape": '"', "enforceSchema": "false"}
        if source_format == "csv"
        else {}
    )
    return spark.read.load(location, source_format, **options)


def read_delivered_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of CSV files as deliveries. A file modified since the last read counts as a new delivery."""
    return _read_whole_files(spark, location).toDF(
        "file_id", "file_name", "arrived_at", "content"
    )


def read_requests(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read a request log, or a directory with one request per file if the format is `json`."""
    if source_format == "json":
        return (
            _read_whole_files(spark, location)
            .drop("name")
            .toDF("request_id", "received_at", "body")
        )
    return read_source(spark, location, source_format)


def _read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.load(location, "binaryFile").selectExpr(
        "xxhash64(path, modificationTime) as id",
        "substring_index(path, '/', -1) as name",
        "convert_timezone('UTC', cast(modificationTime as timestamp_ntz)) as changed_at",
        "cast(content as string) as text",
    )
