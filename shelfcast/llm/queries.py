"""Queries that run each corpus operator on a full table, given a SparkSession and the table directory.

When an operator produces texts, ids or files, the query returns their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.masked_lm import MaskedLanguageModel
from shelfcast.llm.packing import pack_pieces, tokenize_into_pieces
from shelfcast.llm.piece_encoding import PieceCodec
from shelfcast.llm.pivot_search import PivotIndex
from shelfcast.llm.projection_forest import ForestIndex
from shelfcast.llm.secret_scan import RULES, SecretScanner
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.warc import read_warc, write_warc
from shelfcast.llm.word_cache import resolve_tokenizer_path
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end. Per-kind counts and the digest cover plaintext secrets only.

    Spans cover the full regex match, so an assignment's span starts at the variable name.
    """
    scanner = SecretScanner(whole_matches=True)
    findings_df = _read_table(spark, sf_dir, "documents").select(
        "doc_id", scanner.findings("text").alias("findings")
    )
    kinds = [rule.kind for rule in RULES]
    plaintext_findings = F.filter(
        "findings",
        lambda finding: (F.size(finding.layers) == 0) & finding.kind.isin(kinds),
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda finding: finding.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *map(count_findings, kinds),
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        (F.size("findings") - F.size(plaintext_findings))
        .cast("bigint")
        .alias("n_encoded"),
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, with components quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).otherwise(scaled)

    vectors = _read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    hits = PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)
    return hits.withColumn("score", F.col("score").try_cast("bigint"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours of every 100th vector from the forest index, excluding zero vectors."""
    vectors = _read_table(spark, sf_dir, "embeddings").filter(
        F.exists("embedding", lambda component: component != 0)
    )
    return ForestIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = tokenize_into_pieces(
        _read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record."""
    output_path = new_scratch_path(spark, "warc")
    write_warc(_read_table(spark, sf_dir, "pages"), output_path)
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encode_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, digests of its ids and decoded text, and final byte offset."""
    pieces = PieceCodec(spark, resolve_tokenizer_path(PIECE_TOKENIZER)).encode(
        "text", with_decoded=True
    )
    encoded_df = _read_table(spark, sf_dir, "documents").select(
        "doc_id", pieces.alias("pieces")
    )
    return encoded_df.select(
        "doc_id",
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        F.element_at("pieces.ends", -1).cast("bigint").alias("spanned_bytes"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of other documents with Jaccard similarity >= 0.8."""
    return jaccard_join(_read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = docs.withColumn(
        "guess",
        LanguageIdentifier.fit(docs.filter("not held_out")).guess(spark, "text"),
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "guess.lang as lang_pred",
        "guess.score",
        "guess.ambiguous",
    )


def score_fluency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and pseudo-perplexity under a model fitted on the full corpus."""
    docs = _read_table(spark, sf_dir, "documents")
    score = MaskedLanguageModel.fit(docs).score(spark, "text")
    return docs.select("doc_id", score.alias("score")).select("doc_id", "score.*")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document and return word counts and a digest of the remaining text."""
    deduped_df = remove_duplicate_substrings(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))
