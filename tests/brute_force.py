"""Row-by-row reference implementations in plain Python, used to verify the distributed code."""

import datetime
import math
import random
import statistics
from collections import defaultdict

from shelfcast.schema import MODEL_INPUTS
from tests.helpers import day


def demand_by_series(raw_rows: list[tuple]) -> dict[tuple, dict[datetime.date, float]]:
    """Aggregate well-formed raw order lines into daily totals per series."""
    series = defaultdict(dict)
    for _, sale_date, store, item, qty, _ in raw_rows:
        date = datetime.date.fromisoformat(sale_date)
        series[store, item][date] = series[store, item].get(date, 0.0) + float(qty)
    return series


def calendar_inputs(date: datetime.date) -> tuple:
    angle = 2 * math.pi * date.timetuple().tm_yday / 365
    date_parts = (
        int(date.strftime("%w")) + 1,
        int(date.strftime("%U")),
        date.month,
        (date.month + 2) // 3,
        date.year,
    )
    return *date_parts, math.sin(angle), math.cos(angle)


def history_inputs(demand: dict[datetime.date, float], date: datetime.date) -> tuple:
    history_days = min((date - min(demand)).days, 28)
    history = [
        demand.get(date - datetime.timedelta(lag), 0.0)
        for lag in range(1, history_days + 1)
    ]
    lags = [history[lag - 1] if lag <= history_days else None for lag in (1, 7, 14, 28)]
    rolling_means = [
        statistics.fmean(history[:window]) if history else None
        for window in (7, 14, 28)
    ]
    return (
        *lags,
        *rolling_means,
        statistics.stdev(history) if history_days > 1 else None,
    )


def feature_table(
    series: dict[tuple, dict[datetime.date, float]], warm_up_days: int = 28
) -> list[tuple]:
    rows = []
    for key, demand in series.items():
        for day_offset in range(warm_up_days, (max(demand) - min(demand)).days + 1):
            date = min(demand) + datetime.timedelta(day_offset)
            rows.append(
                (
                    date,
                    *key,
                    demand.get(date, 0.0),
                    *calendar_inputs(date),
                    *history_inputs(demand, date),
                )
            )
    return rows


def weekly_pattern_features(
    series_per_store: dict[str, int], n_dates: int = 100, seed: int = 1
) -> list[tuple]:
    """Generate a feature table with weekly seasonality: each series has a base level that doubles on weekends."""
    rng = random.Random(seed)
    series = {}
    for store, n_series in series_per_store.items():
        for item in range(n_series):
            level = 1 + 3 * (item % 4)
            means = {
                day(offset): level * (2 if day(offset).weekday() > 4 else 1)
                for offset in range(n_dates + 28)
            }
            noisy_demand = {
                date: float(round(rng.gauss(mean, math.sqrt(mean) / 2)))
                for date, mean in means.items()
            }
            series[store, f"item {item}"] = noisy_demand
    return feature_table(series)


def random_trees(
    version: int, n_trees: int, seed: int = 3, excluded_feature: str = "year"
) -> list[tuple]:
    """Generate `model_trees` rows: a base score followed by random unbalanced trees with a maximum depth of 8."""
    rng = random.Random(seed)
    feature_names = [name for name in MODEL_INPUTS if name != excluded_feature]

    def build_subtree(nodes: list, depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-1, 1)})
        if depth < 2 or (depth < 8 and rng.random() < 0.75):
            split = {
                "feature": rng.choice(feature_names),
                "threshold": rng.choice([0.0, 0.37, 1.0, 2.0, 4.53]),
            }
            children = {
                "left_child": build_subtree(nodes, depth + 1),
                "right_child": build_subtree(nodes, depth + 1),
            }
            nodes[node_index] = {
                **split,
                **children,
                "missing_left": rng.random() < 0.5,
            }
        return node_index

    trees = [(version, 0, [{"leaf_value": 0.5}])]
    for tree_index in range(1, n_trees):
        trees.append((version, tree_index * 10, []))
        build_subtree(trees[-1][2], 0)
    return trees


def prediction(trees: list[tuple], inputs: list[float | None]) -> float:
    features = dict(zip(MODEL_INPUTS, inputs, strict=True))
    total = 0.0
    for _, _, nodes in trees:
        node = nodes[0]
        while "feature" in node:
            value = features[node["feature"]]
            goes_left = (
                node["missing_left"] if value is None else value <= node["threshold"]
            )
            node = nodes[node["left_child" if goes_left else "right_child"]]
        total += node["leaf_value"]
    return total
