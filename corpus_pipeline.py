"""Pipeline that turns raw documents into packed training sequences, using five `shelfcast.llm` stages.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns and recompute `n_chars` for rows whose text changed. An empty input produces an
empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.jaccard_join import jaccard_join, deduplicate_by_class
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from shelfcast.llm.queries import WORD_TOKENIZER
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.tasks import columns_except
from shelfcast.llm.word_cache import resolve_tokenizer_path
from shelfcast.session import build_session, materialize_to_parquet
from shelfcast.sources.inputs import table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters or is ambiguous among the languages labelled in `docs`.

    The filter ignores a row's own label, even if missing. Duplicate rows get the same result.
    """
    return docs.filter(~LanguageIdentifier.fit(docs).guess(spark, "text").rejected)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of near duplicates, keeping the row with the smallest doc_id.

    Rows with no doc_id or no words never match another row and are always kept.
    """
    return deduplicate_by_class(docs, jaccard_join(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 13-word span that appears in an earlier document, and drop documents left empty.

    Rows with no doc_id or no words are unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_duplicate_substrings(_pack_metadata(docs)).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    return _unpack_metadata(
        deduped_df, docs, F.col("text"), changed=F.col("n_removed") > 0
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets. No rows are dropped; null and secret-free texts are unchanged."""
    redacted_df = _pack_metadata(docs).withColumn(
        "masked", SecretScanner().redacted("text")
    )
    return _unpack_metadata(
        redacted_df, docs, F.col("masked"), changed=F.col("masked") != F.col("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a 2,048-token sequence.

    A null or empty text yields only the end token. Use `packing.assemble_sequences` to concatenate
    the pieces of each sequence.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER)).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, nesting the metadata in a struct to avoid name collisions with a stage's columns."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("given")
    )


def _unpack_metadata(
    packed_df: DataFrame, docs: DataFrame, text: Column, changed: Column
) -> DataFrame:
    columns = {name: F.col("given")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(columns["n_chars"])
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


if __name__ == "__main__":
    main()
