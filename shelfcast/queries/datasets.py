"""Training dataset queries: feature rows, ID codes and date-based splits."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.dataset import limit_rows, prepare_dataset
from shelfcast.operators.encoding import build_id_codes
from shelfcast.operators.splitting import default_date_split, summarize_splits
from shelfcast.plans.id_codes import CODE_TABLE, extend_code_table
from shelfcast.queries.ingestion import clean_demand_rows
from shelfcast.schema import MODEL_INPUTS, SERIES_DAY_KEY
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history


def load_features_limited(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Load the feature table with the trainer's deterministic row limit, so quick runs are reproducible."""
    return limit_rows(read_feature_history(spark, data_dir), limit)


def id_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense integer code to every store and item, in order of first appearance."""
    return build_id_codes(read_feature_history(spark, data_dir))


def extend_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign codes to new stores and items, without changing the codes used in training."""
    history = read_feature_history(spark, data_dir)
    cleaned_lines = clean_demand_rows(spark, data_dir)
    return extend_code_table(
        history, cleaned_lines, new_scratch_path(spark, "codes")
    ).read(CODE_TABLE)


def date_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges and sizes of the train, calibration and test splits."""
    history = read_feature_history(spark, data_dir)
    return summarize_splits(history, default_date_split(history))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature row with its split, its label and the model inputs in training column order."""
    dataset = prepare_dataset(read_feature_history(spark, data_dir))
    rows = dataset.rows.withColumn("split", dataset.split.name())
    return rows.selectExpr(*SERIES_DAY_KEY, "split", "y_true as y", *MODEL_INPUTS)
