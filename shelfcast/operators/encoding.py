"""Encode store and item ids as dense integer codes, which the model uses to distinguish series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import unpivot_ids
from shelfcast.operators.joins import Sized, lookup_join, materialize_with_size
from shelfcast.operators.ranking import with_row_number


def build_id_codes(df: DataFrame) -> DataFrame:
    """Return the `first_date` and zero-based `code` per `kind` (store, item) and `id`, numbered by first date, then id."""
    return _assign_codes(_get_first_dates(df))


def encode_new_ids(codes: DataFrame, df: DataFrame) -> DataFrame:
    """Return codes for the ids in `df` that are missing from `codes`, continuing each kind's numbering."""
    new_codes = _assign_codes(_get_first_dates(df).join(codes, ["kind", "id"], "anti"))
    offsets = materialize_with_size(
        codes.groupBy("kind").agg(F.count("*").alias("taken"))
    )
    shifted_code = F.col("code") + F.coalesce("taken", F.lit(0))
    return lookup_join(new_codes, offsets, ["kind"], "left").select(
        "kind", "id", "first_date", shifted_code.alias("code")
    )


def with_id_codes(df: DataFrame, codes: Sized) -> DataFrame:
    """Add `store_id_enc` and `item_id_enc`; they are null for ids without a code."""
    for kind in ("store", "item"):
        df = lookup_join(df, _filter_codes_by_kind(codes, kind), [f"{kind}_id"], "left")
    return df


def _filter_codes_by_kind(codes: Sized, kind: str) -> Sized:
    columns = f"id as {kind}_id", f"code as {kind}_id_enc"
    return codes.subset(
        lambda df: df.filter(F.col("kind") == kind).selectExpr(*columns)
    )


def _get_first_dates(df: DataFrame) -> DataFrame:
    return (
        unpivot_ids(df, "date")
        .groupBy("kind", "id")
        .agg(F.min("date").alias("first_date"))
    )


def _assign_codes(ids: DataFrame) -> DataFrame:
    return with_row_number(ids, ["first_date", "id"], "code", within=["kind"])
