"""Tests for outputs that consumers read directly by table name or file path."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.plans import warehouse
from shelfcast.plans.run_outputs import publish_runs, summarize_published_runs
from shelfcast.schema import FEATURE_COLUMNS, PREDICTION_COLUMNS
from tests import brute_force
from tests.helpers import assert_same_rows, day, make_df, noon, make_sale


def test_catalog_tables_are_fully_overwritten_and_survive_failed_run(
    spark, tmp_path, monkeypatch
):
    content = "Date,ship-state,SKU,Qty\n2024-02-02,north,cap,4\nbad"
    deliveries_df = make_df(spark, [(1, "a.csv", noon(0), content)], "demand_files")

    def load(*raw_rows, feature_table="features"):
        raw_df = make_df(spark, raw_rows, "raw_demand")
        warehouse.load_warehouse(
            raw_df,
            deliveries_df,
            "sales",
            str(tmp_path / "ware house"),
            "lines",
            feature_table,
        )

    load(make_sale(0, item="hat"), make_sale(40, item="hat"))
    load(make_sale(0), make_sale(0))
    assert spark.table("sales.lines").count() == 3
    original_feature_rows = warehouse.feature_rows
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        failing_col = F.raise_error("lost").cast("double")
        patch.setattr(
            warehouse,
            "feature_rows",
            lambda sales: original_feature_rows(sales).withColumn("y", failing_col),
        )
        load(make_sale(1))

    expected = brute_force.feature_table(
        brute_force.demand_by_series([make_sale(0, 2), make_sale(32, 4)])
    )
    assert_same_rows(
        spark.sql(f"select {', '.join(FEATURE_COLUMNS)} from sales.features"), expected
    )
    assert spark.sql("show partitions sales.features").count() == len(expected)
    spark.range(1).write.saveAsTable("sales.managed")
    with pytest.raises(ValueError, match="not an external table"):
        load(make_sale(0), feature_table="managed")
    assert spark.table("sales.managed").count() == 1


def test_republishing_run_overwrites_only_its_own_files(spark, location):
    def make_prediction(run_id: int, store: str, y_pred: float) -> tuple:
        return run_id, day(0), store, "cap", 1.0, y_pred, 0.0, 9.0

    assert summarize_published_runs(
        spark, location, publish_runs(make_df(spark, [], "run_predictions"), location)
    ).isEmpty()
    publish_runs(
        make_df(
            spark,
            [make_prediction(-1, "kept", 3.0), make_prediction(2, "old", 1.0)],
            "run_predictions",
        ),
        location,
    )
    new_rows = [
        make_prediction(2, 'é, "quoted"\n', 0.1 + 0.2),
        make_prediction(2, "", 1.0),
    ]
    assert publish_runs(make_df(spark, new_rows, "run_predictions"), location) == [2]

    part_files = sorted(Path(location, "runs/2/train/predictions.csv").glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines(keepends=True))
    ]
    assert list(rows[0]) == PREDICTION_COLUMNS
    assert {row["store_id"]: float(row["y_pred"]) for row in rows} == {
        row[2]: row[5] for row in new_rows
    }
    assert json.loads(Path(location, "runs/2/train/metrics.json").read_text())[
        "metrics"
    ]["mae"] == pytest.approx(0.35)
    summary = summarize_published_runs(spark, location, [-1, 2]).select(
        "run_id", "n_rows", "mae"
    )
    assert_same_rows(summary, [(-1, 1, 2.0), (2, 2, 0.35)])
