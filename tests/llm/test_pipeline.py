import base64

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.queries import WORD_TOKENIZER
from shelfcast.llm.word_cache import resolve_tokenizer_path
from shelfcast.session import materialize_to_parquet
from tests.helpers import assert_same_rows, make_df, write_parquet
from tests.llm.corpora import replace_words, random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(spark):
    texts = {
        doc_id: random_text(doc_id, 120, ["aa", "bb"][doc_id % 2])
        for doc_id in range(20)
    }
    # This is a fake credential for testing.
    secret = base64.b64encode(b"token=Made-Up-Value00").decode()
    texts |= {
        20: None,
        21: "123 456",
        22: texts[0],
        24: replace_words(texts[2], 1, 0),
        26: f"{random_text(26, 80)} {random_text(4, 60)} the end",
        28: f"{random_text(28, 30)} {secret} more",
        30: random_text(6, 40),
        None: random_text(32, 30),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 5 else ["aa", "bb"][(doc_id or 0) % 2],
            None,
            len(text or ""),
            "own",
            "own",
        )
        for doc_id, text in texts.items()
    ]
    docs = make_df(
        spark, rows + rows[:1], f"{DOCUMENTS_SCHEMA}, n_removed string, given string"
    )
    expected_changes = [
        ([20, 21], {}),
        ([22, 24], {}),
        ([30], {26: f"{random_text(26, 80)} the end"}),
        ([], {28: f"{random_text(28, 30)} {secret[:8]}[SECRET] more"}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id not in dropped_ids
        }
        result = materialize_to_parquet(stage(spark, docs, ""), name)
        assert result.dtypes == docs.dtypes
        expected = [
            (doc_id, text, len(text), "own", "own") for doc_id, text in texts.items()
        ]
        assert_same_rows(
            result.drop("lang", "source"),
            expected + expected[:1] * (name == "language_id"),
        )
        docs = result

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    expected = {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows
    } == expected


def test_pipeline_packs_sample_documents_into_nearly_full_sequences(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    n_docs, avg_sequence_length = packed_df.selectExpr(
        "count(distinct doc_id)", "sum(length) / count(distinct sequence_id)"
    ).first()
    assert (
        0.75
        < n_docs / spark.read.parquet(f"{data_dir}/documents.parquet").count()
        < 0.95
    )
    assert 2000 < avg_sequence_length <= 2048


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
