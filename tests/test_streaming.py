"""Test streaming jobs with out-of-order data across multiple micro-batches, including restarts and batch replay."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.operators.trees import load_serving_model
from shelfcast.plans.ingest import QUARANTINE
from shelfcast.plans.totals import DAILY_TOTALS
from shelfcast.schema import MODEL_INPUTS, SERIES_KEY
from shelfcast.sources.inputs import stream_files, stream_input
from shelfcast.sources.outputs import Output
from shelfcast.streaming import demand, outcomes, requests
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    noon,
    random_sales,
    request,
    make_sale,
    write_parquet,
)


class FileStreamSource:
    """A streaming input directory to which tests add one Parquet file per micro-batch."""

    def __init__(self, spark, data_dir: Path, table: str):
        self.folder = data_dir / f"{table}.parquet"
        self.table = table
        self.folder.mkdir()
        self.stream = stream_files(spark, str(self.folder), table, files_per_batch=1)

    def add(self, *batches: list[tuple]) -> None:
        for rows in batches:
            write_parquet(
                self.folder / f"{len([*self.folder.iterdir()])}.parquet",
                rows,
                self.table,
            )


@pytest.fixture
def catch_up(spark, location):
    """Run a job on all available input, then delete its last checkpoint commit to simulate a crash."""

    def run_job(job, *args) -> Output:
        job(*args, location).awaitTermination()
        commits_dir = Path(location, "_progress", "commits")
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for commit_file in (
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ):
            commit_file.unlink()
        return Output(spark, location)

    return run_job


def test_daily_totals(spark, tmp_path, catch_up):
    sales = random_sales(seed=5, n_days=30)
    source = FileStreamSource(spark, tmp_path, "raw_demand")
    source.add([], sales[::2])
    catch_up(demand.maintain_daily_totals, source.stream)
    source.add(sales[1::2], [(1, "soon", None, None, None, noon(0))])
    totals = (
        catch_up(demand.maintain_daily_totals, source.stream)
        .read(DAILY_TOTALS)
        .collect()
    )
    demand_by_series = brute_force.demand_by_series(sales)
    expected = [
        (date, *key, y)
        for key, daily_demand in demand_by_series.items()
        for date, y in daily_demand.items()
    ]
    assert_same_rows([row[:4] for row in totals], expected)
    assert sum(row.n_lines for row in totals) == len(sales)


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_batches(
    spark, tmp_path, location
):
    Output(spark, location).commit(batch_id=5)
    source = FileStreamSource(spark, tmp_path, "raw_demand")
    source.add([make_sale(0)])
    with pytest.raises(StreamingQueryException, match="holds batch 5"):
        demand.maintain_daily_totals(source.stream, location).awaitTermination()


def test_stream_reads_all_files_of_a_multi_file_table(spark, tmp_path, catch_up):
    FileStreamSource(spark, tmp_path, "raw_demand").add([make_sale(0)], [make_sale(0)])
    output = catch_up(
        demand.maintain_daily_totals, stream_input(spark, str(tmp_path), "raw_demand")
    )
    assert output.read(DAILY_TOTALS).first().n_lines == 2


def test_latest_features(spark, tmp_path, catch_up):
    sales = random_sales(seed=6, n_series=30)
    source = FileStreamSource(spark, tmp_path, "raw_demand")
    source.add(sales[::3])
    catch_up(demand.maintain_latest_features, source.stream)
    source.add(sales[1::3], sales[2::3])
    output = catch_up(demand.maintain_latest_features, source.stream)
    latest_by_series = {
        row[1:3]: row
        for row in sorted(
            brute_force.feature_table(brute_force.demand_by_series(sales))
        )
    }
    assert_same_rows(output.read(demand.LATEST_FEATURES), latest_by_series.values())

    source.add([make_sale(200, 1, *min(latest_by_series))])
    output = catch_up(demand.maintain_latest_features, source.stream)
    for table in (demand.LATEST_FEATURES, demand.SERIES_STATE):
        assert_same_rows(
            spark.read.parquet(output.folders(table)[-1]).select(*SERIES_KEY),
            [min(latest_by_series)],
        )


def test_file_totals_retract_a_superseded_file(spark, tmp_path, catch_up):
    def make_demand_file(
        file_id: int, file_name: str, arrival_day: int, *lines: str
    ) -> tuple:
        content = "\n".join(
            ["Date,Qty,ship-state,SKU", *(f"{line},north,cap" for line in lines)]
        )
        return file_id, file_name, noon(arrival_day), content

    source = FileStreamSource(spark, tmp_path, "demand_files")
    source.add(
        [
            make_demand_file(1, "a", 1, "1/1/2024,1e15", "3/1/2024,1"),
            make_demand_file(2, "b", 1, "1/1/2024,0.1", "short"),
        ]
    )
    catch_up(demand.maintain_file_totals, source.stream)
    source.add(
        [
            make_demand_file(3, "a", 2, "1/1/2024,1"),
            make_demand_file(4, "b", 0, "5/1/2024,7"),
        ]
    )
    output = catch_up(demand.maintain_file_totals, source.stream)
    assert_same_rows(
        output.read(demand.FILE_TOTALS), [(day(0), "north", "cap", 1.1, 2)]
    )
    assert_same_rows(
        output.read(QUARANTINE).select("file_id", "reason"), [(2, "wrong_field_count")]
    )


def test_each_prediction_is_logged_exactly_once(spark, tmp_path, catch_up):
    trees = brute_force.random_trees(version=2, n_trees=4)
    source = FileStreamSource(spark, tmp_path, "predict_requests")
    model = load_serving_model(make_df(spark, trees, "model_trees"))
    first_request = request(1, 50, [{"lag_1": 0}, {"lag_1": 3}])
    late_request = request(2, 0, [{"lag_1": 9}])
    invalid_request = request(3, 0, [])
    source.add([first_request, first_request, invalid_request])
    catch_up(requests.maintain_prediction_log, source.stream, model)
    source.add([late_request, first_request, invalid_request])
    output = catch_up(requests.maintain_prediction_log, source.stream, model)

    expected = []
    for request_id, instance_index, received_day, lag in [
        (1, 0, 50, 0.0),
        (1, 1, 50, 3.0),
        (2, 0, 0, 9.0),
    ]:
        y_pred = brute_force.prediction(
            trees, [lag if name == "lag_1" else None for name in MODEL_INPUTS]
        )
        expected.append(
            (request_id, instance_index, day(received_day), 2, y_pred, lag, None, None)
        )
    assert_same_rows(output.read(requests.PREDICTION_LOG), expected)
    assert_same_rows(
        output.read(requests.QUARANTINE).select("request_id", "reason"), [(3, "empty")]
    )


def test_outcomes_update_from_both_forecast_and_sales_streams(
    spark, tmp_path, catch_up
):
    def make_forecast(forecast_id: int, target_day: int, y_hi=2.0) -> tuple:
        return forecast_id, noon(0), day(target_day), "north", "cap", 1.0, 0.0, y_hi

    def run_and_collect_outcomes() -> list[tuple]:
        output = catch_up(
            outcomes.maintain_outcomes, forecast_source.stream, sales_source.stream
        )
        return sorted(
            output.read(outcomes.OUTCOMES)
            .select("forecast_id", "y_true", "abs_error", "covered")
            .collect()
        )

    forecast_source = FileStreamSource(spark, tmp_path, "forecast_log")
    sales_source = FileStreamSource(spark, tmp_path, "raw_demand")
    forecast_source.add(
        [make_forecast(1, 1), make_forecast(2, 11, y_hi=None), make_forecast(3, 90)]
    )
    assert run_and_collect_outcomes() == []
    sales_source.add([make_sale(1, 2), make_sale(10, 7)])
    assert run_and_collect_outcomes() == [(1, 2.0, 1.0, True)]
    forecast_source.add([make_forecast(1, 1), make_forecast(4, 1, y_hi=5.0)])
    sales_source.add([make_sale(1, 2, loaded=60), make_sale(40, item="hat")])
    assert run_and_collect_outcomes() == [
        (1, 4.0, 3.0, False),
        (2, 0.0, 1.0, None),
        (4, 4.0, 3.0, True),
    ]
