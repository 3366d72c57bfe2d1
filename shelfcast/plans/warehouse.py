"""Raw order lines and their features, published as catalog tables for SQL clients."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.features import feature_rows
from shelfcast.operators.series import clean_sales
from shelfcast.plans.feature_table import FEATURES
from shelfcast.plans.ingest import RAW_LINES, ingest_files
from shelfcast.schema import ORDER_FILE_HEADER_MAP, ddl
from shelfcast.sources import files
from shelfcast.sources.addresses import put_in_catalog
from shelfcast.sources.outputs import Table

ORDER_LINES = Table("order_lines", ddl([*ORDER_FILE_HEADER_MAP.values()], "string"))
RAW_TABLE = "raw_demand"
FEATURE_TABLE = "features_demand_daily"


def load_warehouse(
    raw: DataFrame,
    deliveries: DataFrame,
    database: str,
    location: str,
    raw_table: str = RAW_TABLE,
    feature_table: str = FEATURE_TABLE,
) -> None:
    """Create or replace the raw table and its feature table from `raw` and the valid lines of `deliveries`.

    Deliveries are ingested into `<location>/ingested`, where invalid ones are quarantined. If `database`
    does not exist, it is created at `location`. The load is idempotent.
    """
    spark = raw.sparkSession
    create_sql = (
        "create database if not exists identifier(:database) location :location"
    )
    spark.sql(
        create_sql,
        {
            "database": database,
            "location": unquote(files.qualify_path(spark, location)),
        },
    )
    ingested = ingest_files(deliveries, f"{location}/ingested").read(RAW_LINES)
    string_cols = [F.col(name).cast("string") for name in ORDER_LINES.columns]
    lines = put_in_catalog(
        ORDER_LINES,
        raw.select(*string_cols).union(ingested.select(*string_cols)),
        database,
        raw_table,
    )
    put_in_catalog(FEATURES, feature_rows(clean_sales(lines)), database, feature_table)


def reconcile(raw: DataFrame, features: DataFrame) -> DataFrame:
    """Compare order line counts and quantities with feature row counts and totals for each date in either table."""
    raw_stats = (
        clean_sales(raw)
        .groupBy("date")
        .agg(F.count("*").alias("n_lines"), F.sum("y").alias("total_qty"))
    )
    sum_cols = [F.sum(name).alias(f"total_{name}") for name in ("y", "roll_mean_28")]
    feature_stats = features.groupBy("date").agg(
        F.count("*").alias("n_feature_rows"), *sum_cols
    )
    return raw_stats.join(feature_stats, "date", "full").fillna(0)
