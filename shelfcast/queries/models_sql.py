"""DuckDB reference SQL for the queries in `models`."""

from shelfcast.queries.datasets_sql import FEATURE_MATRIX, ID_CODE_TABLES
from shelfcast.queries.evaluation_sql import POINT_METRICS
from shelfcast.queries.features_sql import NEXT_DAY_FEATURES
from shelfcast.schema import MODEL_INPUTS

_SERVING_MODEL_TREES = (
    "(FROM model_trees QUALIFY model_version = max(model_version) OVER ())"
)


def _tree_traversal_ctes(input_sql: str, trees_table: str) -> str:
    """Build CTEs defining `inputs` (the numbered input rows) and `leaves` (the leaf each row reaches in each tree)."""
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_no FROM ({input_sql})
        ), cells AS MATERIALIZED (
            SELECT row_no, unnest({MODEL_INPUTS}) AS feature, unnest([{", ".join(MODEL_INPUTS)}]) AS cell FROM inputs
        ), tree_nodes AS MATERIALIZED (
            SELECT model_version, tree_no, (generate_subscripts(nodes, 1) - 1)::INT AS node,
                unnest(nodes, recursive := true)
            FROM {trees_table}
        ), walk AS (
            SELECT row_no, model_version, tree_no, node FROM inputs JOIN tree_nodes ON node = 0
            UNION ALL
            SELECT row_no, model_version, tree_no,
                if(coalesce(cell <= threshold, missing_left), left_child, right_child)
            FROM walk JOIN tree_nodes USING (model_version, tree_no, node) LEFT JOIN cells USING (row_no, feature)
            WHERE feature IS NOT NULL
        ), leaves AS (
            SELECT row_no, model_version, tree_no, leaf_value
            FROM walk JOIN tree_nodes USING (model_version, tree_no, node) WHERE feature IS NULL
        )
    """


def predictions_sql(input_sql: str, trees_table: str = _SERVING_MODEL_TREES) -> str:
    return f"""
        {_tree_traversal_ctes(input_sql, trees_table)}
        SELECT * FROM inputs
        JOIN (SELECT row_no, model_version, sum(leaf_value) AS y_pred FROM leaves GROUP BY ALL) USING (row_no)
    """


SCORE_FEATURE_TABLE = f"""
    SELECT date, store_id, item_id, model_version, y AS y_true, y_pred FROM ({predictions_sql(FEATURE_MATRIX)})
"""

_NEXT_DAY_INPUTS = f"""
    WITH codes AS ({ID_CODE_TABLES})
    SELECT f.*, s.code AS store_id_enc, i.code AS item_id_enc
    FROM ({NEXT_DAY_FEATURES}) f
    LEFT JOIN codes s ON s.kind = 'store' AND s.id = store_id
    LEFT JOIN codes i ON i.kind = 'item' AND i.id = item_id
"""

BATCH_FORECAST_NEXT_DAY = f"""
    WITH width AS MATERIALIZED (
        SELECT quantile_cont(abs(y - y_pred), 0.9) FROM ({predictions_sql(f"FROM ({FEATURE_MATRIX}) WHERE split = 'cal'")})
    )
    SELECT date, store_id, item_id, y_pred, y_pred - (FROM width) AS y_lo, y_pred + (FROM width) AS y_hi,
        store_id_enc IS NULL OR item_id_enc IS NULL AS unseen
    FROM ({predictions_sql(_NEXT_DAY_INPUTS)})
"""

SAVED_MODEL_COMPARISON = f"""
    WITH held_out AS (
        SELECT *, y AS y_true,
            quantile_cont(abs(y - y_pred), 0.9) FILTER (split = 'cal') OVER (PARTITION BY model_version) AS q
        FROM ({predictions_sql(f"FROM ({FEATURE_MATRIX}) WHERE split <> 'train'", "model_trees")})
    ), quality AS (
        SELECT model_version, n_trees, count(*) AS n_test, q, {POINT_METRICS},
            avg((abs(y_true - y_pred) <= q + 1e-9)::INT) AS coverage
        FROM held_out
        JOIN (SELECT model_version, count(*) AS n_trees FROM model_trees GROUP BY ALL) USING (model_version)
        WHERE split = 'test' GROUP BY ALL
    )
    SELECT *, row_number() OVER (ORDER BY rmse, model_version DESC) = 1 AS best FROM quality
"""

BOOSTING_ERROR_CURVE = f"""
    {_tree_traversal_ctes(FEATURE_MATRIX, _SERVING_MODEL_TREES)}, staged AS (
        SELECT split, tree_no, (y - sum(leaf_value) OVER (PARTITION BY row_no ORDER BY tree_no)) ^ 2 AS squared
        FROM leaves JOIN inputs USING (row_no)
    ), curve AS (
        SELECT tree_no, sqrt(avg(squared) FILTER (split = 'train')) AS train_rmse,
            sqrt(avg(squared) FILTER (split = 'cal')) AS cal_rmse,
            sqrt(avg(squared) FILTER (split = 'test')) AS test_rmse
        FROM staged GROUP BY tree_no
    )
    SELECT *, row_number() OVER (ORDER BY cal_rmse, tree_no) = 1 AS best FROM curve
"""
