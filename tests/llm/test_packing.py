import itertools
import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.packing import (
    SequenceCapacity,
    best_fit_decreasing,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from shelfcast.llm.queries import WORD_TOKENIZER, pack_documents
from shelfcast.llm.word_cache import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df
from tests.llm import corpora


def expected_chunks(docs, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def lengths_by_sequence(rows):
    """Yield the piece lengths of each sequence, asserting that offsets are contiguous from 0."""
    sorted_rows = sorted(
        rows, key=lambda row: (row.sequence_id, row.offset, row.length or 0)
    )
    for _, sequence_rows in itertools.groupby(sorted_rows, lambda row: row.sequence_id):
        offsets, lengths = zip(
            *((row.offset, row.length or 0) for row in sequence_rows), strict=True
        )
        assert list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
        yield lengths


@given(
    st.lists(st.integers(0, 20)),
    st.integers(1, 6),
    st.integers(30, 256),
    st.sampled_from(["norm", "dot"]),
)
@settings(deadline=None, database=None, max_examples=200)
def test_batched_best_fit_matches_sequential_reference(
    lengths, max_documents, max_attention, rule
):
    capacity = SequenceCapacity(
        16, max_documents, max_attention, (1.0, 0.5, 0.25), rule
    )
    lengths = sorted(lengths, reverse=True)
    residuals, used_tokens, expected = [], [], []
    for length in lengths:
        demand = capacity.demand(length)
        feasible = [
            bin_id
            for bin_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        best_bin = min(
            feasible,
            key=lambda i: capacity.slack(residuals[i][:, None], demand)[0],
            default=len(residuals),
        )
        if not feasible:
            residuals.append(capacity.limits())
            used_tokens.append(0)
        expected.append((best_bin, used_tokens[best_bin]))
        residuals[best_bin] -= demand
        used_tokens[best_bin] += length
    assert (
        list(
            zip(
                *best_fit_decreasing(np.array(lengths, np.int64), capacity), strict=True
            )
        )
        == expected
    )


def test_weights_determine_which_capacity_is_filled_first():
    lengths = np.array([8, 4, 3, 1])
    assert best_fit_decreasing(lengths, SequenceCapacity(10, 3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert best_fit_decreasing(lengths, SequenceCapacity(10, 3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        corpora.random_text(1, 30_000, "bb"),
    ]
    pieces = tokenize_into_pieces(
        corpora.documents(spark, texts), resolve_tokenizer_path(name), max_tokens=64
    )
    assert_same_rows(pieces, expected_chunks(enumerate(texts), name, 64))


def test_sample_documents_pack_within_one_percent_of_lower_bound(spark, data_dir):
    rows = pack_documents(spark, data_dir).collect()
    docs = [
        (row["doc_id"], row["text"]) for row in corpora.given(data_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_chunks(docs, WORD_TOKENIZER, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = list(map(sum, lengths_by_sequence(rows)))
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)


def test_multi_shard_packing_satisfies_constraints_and_is_independent_of_partitioning(
    spark, either_size
):
    lengths = np.random.default_rng(0).integers(1, 40, 600).tolist()
    rows = [
        (doc_id, 0, length, "old", "own", 1) for doc_id, length in enumerate(lengths)
    ]
    rows += [(None, 0, 5, None, None, None)] * 300 + [(7, None, None, "old", "own", 1)]
    pieces = make_df(
        spark,
        rows,
        "doc_id bigint, piece int, length bigint, offset string, row string, `a.b` int",
    )
    capacity = SequenceCapacity(tokens=100, documents=7, attention=2000, rule="dot")
    packed_df = pack_pieces(pieces, capacity, shard_pieces=200)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "a.b",
        "sequence_id",
        "offset",
    ]
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], [row[:3] + row[4:] for row in rows]
    )
    for piece_lengths in lengths_by_sequence(packed_rows):
        assert (
            sum(piece_lengths) <= 100
            and len(piece_lengths) <= 7
            and sum(length**2 for length in piece_lengths) <= 2000
        )
    assert_same_rows(
        pack_pieces(pieces.repartition(5), capacity, shard_pieces=200), packed_rows
    )


def test_assembled_sequences_round_trip_all_pieces(spark):
    texts = [corpora.random_text(seed, seed) for seed in range(30)]
    pieces = tokenize_into_pieces(
        corpora.documents(spark, texts),
        resolve_tokenizer_path(WORD_TOKENIZER),
        max_tokens=50,
    )
    unpacked = [
        (doc_id, ids.tobytes())
        for row in assemble_sequences(
            pack_pieces(pieces, SequenceCapacity(50))
        ).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1]),
        )
    ]
    assert_same_rows(
        unpacked,
        [piece[::4] for piece in expected_chunks(enumerate(texts), WORD_TOKENIZER, 50)],
    )
