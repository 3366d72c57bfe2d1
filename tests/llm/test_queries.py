import inspect

import pytest

from shelfcast.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, write_parquet

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if name[0] != "_"
]
QUERIES = [query for query in QUERIES if query.__module__ == queries.__name__]
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
CONFLICTING_COLUMNS = [
    "score",
    "rank",
    "spans",
    "findings",
    "pieces",
    "guess",
    "held_out",
    "class_id",
    "n_words",
    "offset",
]


@pytest.mark.parametrize("name", ["top_inner_products", "remove_repeated_passages"])
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir).toArrow(),
        getattr(queries_sql, name.upper()),
        data_dir,
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_input_nulls_and_conflicting_columns_with_stable_schema(
    spark, tmp_path, query
):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(tmp_path / "empty" / f"{name}.parquet", [], schema)
        wide_schema = ", ".join(
            [schema, *(f"{column} string" for column in CONFLICTING_COLUMNS)]
        )
        rows = [
            (row_id, None, None, *CONFLICTING_COLUMNS) for row_id in (0, 0, 1, None)
        ]
        write_parquet(tmp_path / "nulls" / f"{name}.parquet", rows, wide_schema)
    empty_df, nulls_df = (
        query(spark, str(tmp_path / subdir)) for subdir in ("empty", "nulls")
    )
    assert empty_df.collect() == []
    assert nulls_df.dtypes == empty_df.dtypes
    assert {row[0] for row in nulls_df.collect()} - {None} == (
        set() if "query_id" in nulls_df.columns else {0, 1}
    )
