"""Clean raw order lines and report data quality metrics."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions import parsing
from shelfcast.operators.grouping import count_duplicates
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.layout import with_column_once
from shelfcast.schema import SERIES_DAY_KEY

# An order line is late-arriving if it is loaded more than this many days after its sale date.
LATE_AFTER_DAYS = 2


def load_day() -> Column:
    """Return the date on which a raw order line was loaded."""
    return F.col("loaded_at").cast("date")


def clean_order_lines(raw_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols`, `date`, `store_id`, `item_id` and `qty` for each line with a parseable date.

    `sale_date`, `ship_state`, `sku` and `qty` may each be a string or a typed column. Blank ids become
    `UNKNOWN` and unparseable quantities become null. Lines are not deduplicated, because a duplicate
    is indistinguishable from a second sale.
    """
    dated_df = with_column_once(raw_df, "date", _parse_sale_date(raw_df)).filter(
        "date is not null"
    )
    keyed_df = dated_df.withColumns(
        {"store_id": _id(raw_df, "ship_state"), "item_id": _id(raw_df, "sku")}
    )
    return keyed_df.select(
        *passthrough_cols, *SERIES_DAY_KEY, _parse_quantity(raw_df).alias("qty")
    )


def last_sale_date(raw_df: DataFrame) -> datetime.date | None:
    """Return the latest parseable sale date, or `None`. Each distinct value is parsed only once."""
    distinct_dates_df = raw_df.select("sale_date").distinct()
    return distinct_dates_df.agg(F.max(_parse_sale_date(raw_df))).first()[0]


def summarize_load_quality(raw_df: DataFrame) -> DataFrame:
    """Count, per load day, the lines that cleaning drops or corrects and those that are late or duplicated."""
    distinct_lines_df = count_duplicates(raw_df).withColumn(
        "date", _parse_sale_date(raw_df)
    )
    has_valid_date = F.col("date").isNotNull()
    metric_conditions = {
        "n_rows": F.lit(True),
        "n_null_date": F.col("sale_date").isNull(),
        "n_bad_date": F.col("sale_date").isNotNull() & ~has_valid_date,
        "n_kept": has_valid_date,
        "n_blank_store": has_valid_date
        & parsing.is_blank(F.col("ship_state").cast("string")),
        "n_blank_item": has_valid_date & parsing.is_blank(F.col("sku").cast("string")),
        "n_bad_qty": has_valid_date & _parse_quantity(raw_df).isNull(),
        "n_late": F.datediff(load_day(), "date") > LATE_AFTER_DAYS,
    }
    return distinct_lines_df.groupBy(load_day().alias("load_day")).agg(
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
    )


def summarize_load_delays(raw_df: DataFrame) -> DataFrame:
    """Count lines by sale month and load `delay` in days, with the cumulative fraction of the month's lines loaded."""
    lines_df = clean_order_lines(raw_df, F.datediff(load_day(), "date").alias("delay"))
    counts_df = lines_df.groupBy(
        F.trunc("date", "month").alias("month_start"), "delay"
    ).agg(F.count("*").alias("n_lines"))
    month_window = Window.partitionBy("month_start")
    total = F.sum("n_lines")
    return counts_df.withColumn(
        "known_share",
        total.over(month_window.orderBy("delay")) / total.over(month_window),
    )


def unpivot_ids(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot `store_id` and `item_id` into two rows, with columns `kind` (store or item) and `id`."""
    return df.unpivot(
        [*passthrough_cols],
        [F.col("store_id").alias("store"), F.col("item_id").alias("item")],
        "kind",
        "id",
    )


def find_id_case_variants(lines_df: DataFrame) -> DataFrame:
    """Find ids that differ only in case and therefore split a series. `main_id` is the most frequent variant."""
    # The root collation makes lower-casing independent of the JVM's locale.
    lowercase_id = F.lower(F.collate("id", "UNICODE")).cast("string")
    counts_df = (
        unpivot_ids(lines_df).groupBy("kind", "id").agg(F.count("*").alias("n_rows"))
    )
    ids_df = materialize_with_size(counts_df.withColumn("folded", lowercase_id)).rows
    groups_df = ids_df.groupBy("kind", "folded").agg(
        F.min_by("id", F.struct(-F.col("n_rows"), "id")).alias("main_id"),
        F.count("*").alias("n_spellings"),
    )
    variants_df = lookup_join(
        ids_df,
        materialize_with_size(groups_df.filter("n_spellings > 1")),
        ["kind", "folded"],
    )
    return variants_df.select("kind", "id", "folded", "main_id", "n_rows")


def _get_column_type(raw_df: DataFrame, col_name: str) -> DataType:
    return raw_df.schema[col_name].dataType


def _parse_sale_date(raw_df: DataFrame) -> Column:
    if isinstance(
        _get_column_type(raw_df, "sale_date"),
        (DateType, TimestampType, TimestampNTZType),
    ):
        return F.col("sale_date").cast("date")
    return parsing.sale_date(F.col("sale_date").cast("string"))


def _id(raw_df: DataFrame, col_name: str) -> Column:
    value = F.col(col_name)
    if not isinstance(_get_column_type(raw_df, col_name), NumericType):
        return parsing.series_id(value.cast("string"))
    string_value = value.cast("string")
    if isinstance(_get_column_type(raw_df, col_name), FractionalType):
        # Schema inference turns integer ids into doubles, so normalise 12.0 back to 12.
        int_value = value.try_cast("bigint")
        string_value = F.when(int_value == value, int_value.cast("string")).otherwise(
            string_value
        )
    return F.coalesce(string_value, F.lit(parsing.UNKNOWN_ID))


def _parse_quantity(raw_df: DataFrame) -> Column:
    if isinstance(_get_column_type(raw_df, "qty"), NumericType):
        return parsing.finite_or_null(F.col("qty").cast("double"))
    return parsing.decimal_number(F.col("qty").cast("string"))
