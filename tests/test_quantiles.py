import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import exact_quantiles
from tests.helpers import assert_same_rows, make_df

QUANTILE_LEVELS = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}


def test_quantiles_are_exact_for_edge_case_distributions(spark, either_size):
    rng = np.random.default_rng(0)
    groups = {
        "one value": [3.0],
        "all equal": [2.5] * 100,
        "mostly zero": [0.0] * 300 + [-0.0, 1.0, 7.0],
        "both signs": rng.normal(size=700),
        "outliers": [*rng.random(300), 1e300, -1e300, 5e-324],
        "packed tight": [*(1 + rng.integers(0, 200, 500) * 2.0**-52), 1.01],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = make_df(
        spark,
        [*rows, ("one value", None), ("no values", None)],
        "name string, x double",
    )
    expected = [
        (name, len(x), *np.quantile(x, [*QUANTILE_LEVELS.values()]).tolist())
        for name, x in groups.items()
    ]
    result = exact_quantiles(df, F.col("x"), QUANTILE_LEVELS, ["name"]).collect()
    assert_same_rows(result, expected)
    assert {row.name: row.median for row in result}["packed tight"] == np.median(
        groups["packed tight"]
    )


def test_single_quantile_without_grouping_keys(spark, either_size):
    df = spark.range(101).select(F.col("id").cast("double").alias("x"))
    assert exact_quantiles(df, F.col("x"), {"q": 0.333}).first().q == pytest.approx(
        33.3
    )
    assert exact_quantiles(df.filter("x < 0"), F.col("x"), {"q": 0.5}).isEmpty()
