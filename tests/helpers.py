"""Test helpers for building small tables and comparing results regardless of row order."""

import contextlib
import datetime
import importlib.util
import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.queries import catalog
from shelfcast.sources.inputs import INPUT_SCHEMAS

QUERIES = catalog()
START = datetime.date(2024, 1, 1)


def day(number: int) -> datetime.date:
    return START + datetime.timedelta(number)


def noon(number: int) -> datetime.datetime:
    return datetime.datetime.combine(day(number), datetime.time(12))


def make_sale(
    sale_day: int, qty=1, store="north", item="cap", loaded: int | None = None
) -> tuple:
    """Build a `raw_demand` row. The load day defaults to the sale day."""
    return (
        1,
        day(sale_day).isoformat(),
        store,
        item,
        str(qty),
        noon(sale_day if loaded is None else loaded),
    )


def request(number: int, received_day: int, instances: list) -> tuple:
    """Build a `predict_requests` row."""
    return number, noon(received_day), json.dumps({"instances": instances})


def random_sales(seed: int, n_series: int = 12, n_days: int = 110) -> list[tuple]:
    """Generate `raw_demand` rows for series of varying length and density.

    Includes returns, fractional quantities, duplicates and late-arriving records.
    """
    rng = random.Random(seed)
    rows = []
    for series in range(n_series):
        first_day, last_day = (
            sorted(rng.choices(range(n_days), k=2)) if series % 2 else (0, n_days - 1)
        )
        for _ in range(rng.choice([1, 3, 20, 80])):
            sale_day = rng.randint(first_day, last_day)
            qty = rng.choice([1, 1, 1, 2, 0, -1, 0.5, 0.1, 40])
            delay = rng.choice([0, 0, 0, 0, 1, 2, 6, 45])
            rows += [
                make_sale(
                    sale_day,
                    qty,
                    f"store {series % 3}",
                    f"item {series}",
                    sale_day + delay,
                )
            ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(rows, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def write_parquet(path: Path, rows, schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def apply_parser(spark, parser, texts) -> dict:
    """Apply a column parser and return a mapping from each input string to its parsed value."""
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(df["text"])).collect())


def collect_rows(result) -> list[tuple]:
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_reference_sql(query_name: str) -> str | None:
    """Return the query's reference DuckDB SQL from its sibling `_sql` module, or None if there is none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the columns and rows that `sql` returns in DuckDB, with a float tolerance of 1e-9."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    assert (result.column_names, len(result)) == (expected.column_names, len(expected))

    float_cols = [
        field.name for field in result.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(result.column_names, key=lambda name: name in float_cols)
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in result.column_names:
        actual_col = result[name]
        expected_col = expected[name].cast(result[name].type)
        if name in float_cols:
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


@contextlib.contextmanager
def running_ahead(spark, data_dir: str, queries: list):
    """Yield a function that returns a query's result.

    Small queries spend most of their time waiting, so several are prefetched concurrently.
    """

    def run_query(query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(3) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: (
            run_query(query) if futures[query].cancel() else futures[query].result()
        )
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
