"""The append-only lookup table that maps store and item IDs to integer codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.encoding import encode_new_ids, build_id_codes
from shelfcast.sources.outputs import Output, Table

# `is_new` marks the IDs that were added after training.
CODE_TABLE = Table("code_table", "kind string, id string, code bigint, is_new boolean")


def extend_code_table(
    training_features: DataFrame, cleaned_lines: DataFrame, location: str
) -> Output:
    """Append codes for unseen IDs in `cleaned_lines`, initializing the table from `training_features` if needed."""
    output = Output(cleaned_lines.sparkSession, location)
    if not output.has(CODE_TABLE):
        output.replace(
            CODE_TABLE,
            build_id_codes(training_features).withColumn("is_new", F.lit(False)),
        )
    output.append(
        CODE_TABLE,
        encode_new_ids(output.read(CODE_TABLE), cleaned_lines).withColumn(
            "is_new", F.lit(True)
        ),
    )
    return output.commit()
