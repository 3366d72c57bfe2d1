import json

import pytest

from shelfcast.cli import main
from shelfcast.plans.scoring import RESPONSES, SCORES
from tests import brute_force
from tests.helpers import random_sales

RAW = random_sales(seed=7, n_days=40)
FEATURES = brute_force.feature_table(brute_force.demand_by_series(RAW))


@pytest.fixture
def shelfcast(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    for part in range(2):
        lines = [
            "Date,ship-state,SKU,Qty",
            *(",".join(row[1:5]) for row in RAW[part::2]),
        ]
        (tmp_path / "landing" / f"orders-{part}.csv").write_text("\n".join(lines))


def test_query_command_saves_full_result(spark, tmp_path, data_dir):
    main(
        [
            "query",
            "--name",
            "date_split_summary",
            "--data",
            data_dir,
            "--save-to",
            str(tmp_path / "splits"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "splits")).count() == 3


def test_missing_required_arguments_exit_with_error(shelfcast, capsys):
    with pytest.raises(SystemExit):
        shelfcast("export-and-train --features @features")
    assert "--output, --run-name" in capsys.readouterr().err
