"""Train one boosted-tree model per group, using the same distributed training as the global model."""

from functools import partial

from pyspark.sql import Column, DataFrame

from shelfcast.operators.boosting import BoostingSettings, fit_boosted_trees
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.ranking import with_row_number
from shelfcast.session import run_concurrently, new_scratch_path
from shelfcast.sources.outputs import empty_dataframe


def fit_predict_per_group(
    df: DataFrame, group_col: str, is_train: Column, settings: BoostingSettings
) -> DataFrame:
    """Fit a model on each group's `is_train` rows and return the remaining rows with `y_pred`.

    The input is written once, partitioned by group, so each fit reads only its own partition.
    Fits run concurrently, each with a task count that scales with its row count.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    groups = materialize_with_size(
        with_row_number(df.select(group_col).distinct(), [group_col], "group_no")
    )
    if not groups.n_rows:
        return empty_dataframe(spark, f"{schema}, y_pred double")
    scratch_path = new_scratch_path(spark, "groups")
    lookup_join(df, groups, [group_col]).hint("rebalance", "group_no").write.parquet(
        f"{scratch_path}/rows", partitionBy="group_no"
    )

    def fit_and_score(group_no: int) -> None:
        group_df = spark.read.schema(schema).parquet(
            f"{scratch_path}/rows/group_no={group_no}"
        )
        model = fit_boosted_trees(group_df.filter(is_train), settings)
        model.score(group_df.filter(~is_train)).write.parquet(
            f"{scratch_path}/scored/group_no={group_no}"
        )

    run_concurrently(
        spark, *(partial(fit_and_score, group_no) for group_no in range(groups.n_rows))
    )
    return spark.read.parquet(f"{scratch_path}/scored").select(*df.columns, "y_pred")
