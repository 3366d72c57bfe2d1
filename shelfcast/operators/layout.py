"""Helpers that prevent expensive expressions from being evaluated more than once per row.

Predicate pushdown in Catalyst inlines a projected expression into every filter pushed past it.
A filter is never pushed past a generator whose output it references, so a single-row generator
acts as a pushdown barrier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` only once per row."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_pushdown_barrier(df: DataFrame, columns: list[str]) -> DataFrame:
    """Block predicate pushdown on the given expensive columns, moving them to the end of the schema."""
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")
