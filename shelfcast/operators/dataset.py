"""Prepare training datasets from a feature table."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.encoding import build_id_codes, with_id_codes
from shelfcast.operators.joins import Sized, materialize_with_size
from shelfcast.operators.ranking import take_first_rows
from shelfcast.operators.splitting import (
    SPLIT_FRACTIONS,
    DateSplit,
    count_by_date,
    split_dates,
)
from shelfcast.schema import MODEL_INPUTS, SERIES_KEY, SERIES_DAY_KEY

_SAMPLING_RESOLUTION = 2**53


@dataclass(frozen=True)
class Dataset:
    """Labelled model inputs with their id codes and date split."""

    rows: DataFrame
    codes: Sized
    split: DateSplit
    rows_per_date: dict[datetime.date, int]

    def part(self, split_name: str) -> DataFrame:
        """Return the rows of the train, cal or test split."""
        return self.rows.filter(self.split.holds(split_name))

    def train_rows_per_date(self) -> dict[datetime.date, int]:
        return {
            date: count
            for date, count in self.rows_per_date.items()
            if date <= self.split.train_end
        }

    def sizes(self) -> dict[str, int]:
        return self.split.sizes(self.rows_per_date)


def prepare_dataset(
    features_df: DataFrame, split_fractions: tuple[float, float] = SPLIT_FRACTIONS
) -> Dataset:
    """Encode and split a feature table. Ids are encoded once, so codes are consistent across splits."""
    rows_per_date = count_by_date(features_df)
    split = split_dates(list(rows_per_date), split_fractions)
    id_codes = materialize_with_size(build_id_codes(features_df))
    return Dataset(
        build_model_inputs(features_df, id_codes), id_codes, split, rows_per_date
    )


def build_model_inputs(
    features_df: DataFrame, id_codes: Sized | None = None
) -> DataFrame:
    """Select the key columns, the label `y_true` if available, and the model inputs as doubles in training order.

    If `id_codes` is omitted, the codes are built from `features_df`.
    """
    label_exprs = ["y as y_true"] if "y" in features_df.columns else []
    input_exprs = [f"cast({name} as double) as {name}" for name in MODEL_INPUTS]
    return with_id_codes(
        features_df, id_codes or materialize_with_size(build_id_codes(features_df))
    ).selectExpr(*SERIES_DAY_KEY, *label_exprs, *input_exprs)


def limit_rows(features_df: DataFrame, limit: int) -> DataFrame:
    """Return the earliest `limit` rows (0 for all), so that quick runs are reproducible."""
    if limit < 0:
        raise ValueError(f"The row limit must be 0 or more, not {limit}.")
    if features_df.isEmpty():
        raise ValueError("The feature table is empty.")
    return take_first_rows(features_df, SERIES_DAY_KEY, limit) if limit else features_df


def sample_series(
    features_df: DataFrame, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return all rows for a random fraction (`share`) of the series, including at least one series.

    Sampling hashes only the series key and the seed, so membership is stable as the table grows.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {share}.")
    series_hash = F.pmod(
        F.xxhash64(F.lit(seed), *SERIES_KEY), F.lit(_SAMPLING_RESOLUTION)
    )
    min_hash = features_df.agg(F.min(series_hash)).first()[0] or 0
    return features_df.filter(
        series_hash <= max(int(share * _SAMPLING_RESOLUTION), min_hash)
    )
