"""Parse and validate delivered CSV files of order lines. The input has one row per delivery, with the file in `content`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.csv_text import split_lines, first_line, split_fields, unquoted
from shelfcast.functions.parsing import parse_plain_decimal, parse_iso_date
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.layout import with_column_once
from shelfcast.schema import ORDER_FILE_HEADER_MAP

SUPERSEDED = "superseded"
NO_CONTENT = "no_content"
BAD_HEADER = "bad_header"
LOADED = "loaded"
BAD_QUOTES = "bad_quotes"
WRONG_FIELD_COUNT = "wrong_field_count"

_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
# Bitmask of the types a value can be parsed as. Every integer is also a valid double.
_TYPE_BITS = {"date": 0b100, "bigint": 0b011, "double": 0b001}


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name by arrival time, breaking ties by the highest `file_id`.

    File content is not shuffled.
    """
    latest = deliveries.groupBy("file_name").agg(
        F.max(F.struct("arrived_at", "file_id")).alias("latest")
    )
    return latest.select("file_name", "latest.*")


def explode_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per non-empty line of each valid file, including its header, and one row per rejected file.

    Each row has the delivery's columns, the file's `header` or `refusal`, and `line_no`, `line` and
    the still-quoted `fields`. `reason` states why the line or file was rejected.
    """
    files = _with_header(deliveries)
    valid_file_lines = F.when(F.col("refusal").isNull(), split_lines(F.col("content")))
    lines = files.select(
        "*", F.posexplode_outer(valid_file_lines).alias("line_no", "line")
    ).drop("content")
    lines = lines.filter("line is distinct from ''").withColumn(
        "line_no", F.col("line_no") + 1
    )
    line_error = F.when(F.col("fields").isNull(), BAD_QUOTES).when(
        F.size("fields") != F.size("header"), WRONG_FIELD_COUNT
    )
    parsed_df = with_column_once(lines, "fields", split_fields(F.col("line")))
    return parsed_df.withColumn("reason", F.coalesce("refusal", line_error))


def validate_lines(file_records: DataFrame) -> DataFrame:
    """Drop the header rows from the output of `explode_records` and map valid lines to the raw table's columns.

    Values are untrimmed strings, or null if empty. Rejected rows (those with a `reason`) keep their `line` instead.
    """
    is_valid = F.col("reason").isNull()
    fields = {
        name: F.when(
            is_valid,
            F.element_at("fields", F.array_position("header", header_name).cast("int")),
        )
        for header_name, name in ORDER_FILE_HEADER_MAP.items()
    }
    unquoted_fields = {
        name: F.when(~F.col(name).isin("", '""'), unquoted(F.col(name)))
        for name in fields
    }
    lines = (
        file_records.filter("line_no is distinct from 1")
        .withColumns(fields)
        .withColumns(unquoted_fields)
    )
    return lines.withColumn("line", F.when(~is_valid, F.col("line"))).drop(
        "header", "refusal", "fields"
    )


def build_landing_report(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's status (superseded, rejected or loaded) and its accepted and rejected line counts."""
    latest_ids = materialize_with_size(
        get_latest_deliveries(deliveries).select("file_id", F.lit(True).alias("counts"))
    )
    files = lookup_join(deliveries, latest_ids, ["file_id"], "left")
    lines = explode_records(
        files.withColumn("content", F.when(F.col("counts"), F.col("content")))
    )
    status = F.when(F.col("counts"), F.coalesce("refusal", F.lit(LOADED))).otherwise(
        SUPERSEDED
    )
    return lines.groupBy("file_id", "file_name", status.alias("status")).agg(
        F.expr("count_if(line_no > 1 and reason is null)").alias("n_accepted"),
        F.expr("count_if(line_no > 1 and reason is not null)").alias("n_rejected"),
    )


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer column types per valid file: the first of date, bigint and double that fits all values, else string."""
    cells = (
        explode_records(deliveries)
        .filter("reason is null")
        .select("*", F.posexplode("fields").alias("position", "field"))
    )
    is_value = (F.col("line_no") > 1) & ~F.col("field").isin("", '""')
    cells = cells.withColumn("value", F.when(is_value, unquoted(F.col("field"))))

    value = F.col("value")
    type_mask = (
        F.when(value.rlike(_INTEGER_PATTERN), _TYPE_BITS["bigint"])
        .when(parse_iso_date(value).isNotNull(), _TYPE_BITS["date"])
        .when(parse_plain_decimal(value).isNotNull(), _TYPE_BITS["double"])
        .when(value.isNotNull(), 0)
    )
    candidate_types = [
        F.when(F.bit_and(type_mask) == bits, name) for name, bits in _TYPE_BITS.items()
    ]
    by_column = cells.groupBy(
        "file_id", "position", F.get("header", "position").alias("column_name")
    )
    return by_column.agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.count(value).alias("n_values"),
    )


def _with_header(deliveries: DataFrame) -> DataFrame:
    content = F.col("content")
    files = with_column_once(
        deliveries, "header", F.transform(split_fields(first_line(content)), unquoted)
    )
    required_headers = F.filter(
        "header", lambda header_name: header_name.isin(*ORDER_FILE_HEADER_MAP)
    )
    is_header_valid = F.sort_array(required_headers).eqNullSafe(
        F.lit(sorted(ORDER_FILE_HEADER_MAP))
    )
    file_error = F.when(content.isNull() | (content == ""), NO_CONTENT).when(
        ~is_header_valid, BAD_HEADER
    )
    return with_column_once(files, "refusal", file_error)
