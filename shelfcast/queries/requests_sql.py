"""DuckDB reference SQL for the queries in `requests`. Assumes request bodies have no duplicate JSON keys."""

from shelfcast.queries.ingestion_sql import parse_decimal_sql, trim_sql
from shelfcast.queries.models_sql import predictions_sql
from shelfcast.schema import MODEL_INPUTS


def _parse_requests_sql(log_table: str, instance_type: str, values_expr: str) -> str:
    """Build SQL that parses each request into `instances` (null if malformed), raw `texts` and parsed `numbers`."""
    return f"""
        WITH documents AS (
            SELECT request_id, received_at::DATE AS day, count(*) AS n_deliveries, TRY_CAST(body AS JSON) AS document
            FROM {log_table} GROUP BY request_id, received_at, body
        ), shaped AS (
            SELECT *, CASE WHEN json_type(document, '$.instances') = 'ARRAY'
                AND list_has_all(['{instance_type}'], json_type(document, '$.instances[*]'))
                THEN json_extract(document, '$.instances[*]') END AS instances
            FROM documents
        ), spelled AS (
            SELECT *, list_transform(instances, lambda instance: {values_expr}) AS texts FROM shaped
        )
        SELECT *, list_transform(
            texts, lambda cells: list_transform(cells, lambda cell: {parse_decimal_sql(trim_sql("cell"))})
        ) AS numbers
        FROM spelled
    """


def _explode_instances_sql(requests_sql: str) -> str:
    return f"""
        SELECT request_id, instance_no, day,
            {", ".join(f"cells[{index}] AS {name}" for index, name in enumerate(MODEL_INPUTS, 1))}
        FROM (
            SELECT request_id, day, (generate_subscripts(numbers, 1) - 1)::INT AS instance_no, unnest(numbers) AS cells
            FROM ({requests_sql})
        )
    """


_ALL_VALUES_NUMERIC = "list_count(flatten(texts)) = list_count(flatten(numbers))"

_NAMED_REQUESTS = f"""
    SELECT *, CASE WHEN instances IS NULL THEN 'malformed'
        WHEN len(flatten(list_transform(instances, lambda instance: json_keys(instance)))) = 0 THEN 'empty'
        WHEN {_ALL_VALUES_NUMERIC} THEN 'ok' ELSE 'bad_value' END AS status
    FROM ({_parse_requests_sql("predict_requests", "OBJECT", f"json_extract_string(instance, {MODEL_INPUTS})")})
"""

_ACCEPTED_POSITIONAL = f"""
    FROM ({_parse_requests_sql("positional_requests", "ARRAY", "json_extract_string(instance, '$[*]')")})
    WHERE list_distinct(list_transform(texts, lambda cells: len(cells))) = [{len(MODEL_INPUTS)}] AND {_ALL_VALUES_NUMERIC}
"""

VALIDATE_REQUESTS = f"SELECT request_id, n_deliveries, status, len(instances)::INT AS n_instances FROM ({_NAMED_REQUESTS})"

PARSE_REQUEST_INSTANCES = _explode_instances_sql(
    f"FROM ({_NAMED_REQUESTS}) WHERE status = 'ok'"
)

SCORE_NAMED_REQUESTS = f"""
    SELECT request_id, instance_no, model_version, y_pred AS prediction FROM ({predictions_sql(PARSE_REQUEST_INSTANCES)})
"""

SCORE_POSITIONAL_REQUESTS = f"""
    SELECT request_id, instance_no, y_pred AS prediction FROM ({predictions_sql(_explode_instances_sql(_ACCEPTED_POSITIONAL))})
"""

SHADOW_SCORE_REQUESTS = f"""
    SELECT day, model_version, count(*) AS n, avg(y_pred) AS mean_prediction, avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM (
        SELECT *, abs(y_pred - arg_max(y_pred, model_version) OVER (PARTITION BY row_no)) AS gap
        FROM ({predictions_sql(PARSE_REQUEST_INSTANCES, "model_trees")})
    )
    GROUP BY day, model_version
"""
