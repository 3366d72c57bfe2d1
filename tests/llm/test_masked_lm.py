import math
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import masked_lm, window_network
from shelfcast.llm.masked_lm import MaskedLanguageModel, Vocabulary
from shelfcast.llm.queries import score_fluency
from shelfcast.llm.window_network import NetworkShape, WindowNetwork
from tests.helpers import write_parquet
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text

TINY_SHAPE = NetworkShape(n_classes=3, class_size=4, radius=2, width=5)


def random_network():
    size = WindowNetwork.untrained(
        TINY_SHAPE, np.ones(TINY_SHAPE.n_ids)
    ).parameters.size
    return WindowNetwork(TINY_SHAPE, np.random.default_rng(1).normal(0, 0.5, size))


def markov_sentence(seed, length=200):
    """Sample a Markov chain with two successors per word, so word order is informative and unigram counts are not."""
    rng = random.Random(seed)
    words = [rng.randrange(50)]
    while len(words) < length:
        words.append((7 * words[-1] + rng.choice([1, 2])) % 50)
    return [f"word{word}" for word in words]


def scores(spark, model, texts):
    rows = (
        documents(spark, texts).select("doc_id", model.score(spark, "text")).collect()
    )
    return [score for _, score in sorted(rows)]


def test_predictions_are_normalised_and_use_bidirectional_context_within_document():
    network = random_network()

    def center_log_prob(*texts):
        bounds = np.cumsum([0, *map(len, texts)])
        return network.log_probabilities(
            np.concatenate(texts).astype(np.uint16), bounds
        )[3]

    assert sum(
        math.exp(center_log_prob([1, 2, 3, token, 4, 5, 6]))
        for token in range(TINY_SHAPE.n_ids)
    ) == pytest.approx(1, abs=1e-5)
    for position in (0, 1, 2, 4, 5, 6):
        perturbed = [9 if i == position else 1 for i in range(7)]
        assert (
            center_log_prob(perturbed) == pytest.approx(center_log_prob([1] * 7))
        ) == (abs(position - 3) > TINY_SHAPE.radius)
    assert center_log_prob([1, 2, 3], [4], [5, 6]) == pytest.approx(
        center_log_prob([7, 7, 7], [4], [8, 8])
    )


def test_training_step_follows_numerical_gradient():
    ids = np.random.default_rng(0).integers(1, 12, 40).astype(np.uint16)
    bounds = np.array([0, 15, 15, 40])
    before, after = random_network(), random_network()
    after.train(ids, bounds, learning_rate=0.01)
    numerical_grad = np.zeros(before.parameters.shape)
    for index in np.ndindex(numerical_grad.shape):
        for sign in (1, -1):
            perturbed = random_network()
            perturbed.parameters[index] += sign * 0.01
            numerical_grad[index] += (
                sign * perturbed.log_probabilities(ids, bounds).sum(dtype=float) / 0.02
            )
    active_cols = np.linalg.norm(numerical_grad, axis=0) > 0.05
    step = (after.parameters - before.parameters)[:, active_cols]
    grad = numerical_grad[:, active_cols]
    assert active_cols.sum() > 50
    assert (
        (step * grad).sum(axis=0)
        > 0.999 * np.linalg.norm(step, axis=0) * np.linalg.norm(grad, axis=0)
    ).all()


def test_held_out_text_has_lower_perplexity_than_shuffled_text_after_multi_shard_training(
    spark, monkeypatch
):
    monkeypatch.setattr(masked_lm, "_FAN_IN", 2)
    docs = documents(spark, [" ".join(markov_sentence(seed)) for seed in range(1800)])
    model = MaskedLanguageModel.fit(docs, shard_tokens=50_000)
    assert model.vocabulary.counts.sum() == 1800 * 200
    held_out = [markov_sentence(seed) for seed in range(5000, 5020)]
    fluent_scores = scores(spark, model, map(" ".join, held_out))
    shuffled_scores = scores(
        spark,
        model,
        [" ".join(random.Random(0).sample(words, len(words))) for words in held_out],
    )
    assert (
        max(score.perplexity for score in fluent_scores)
        < 5
        < 50
        < min(score.perplexity for score in shuffled_scores)
    )

    refit_model = MaskedLanguageModel.fit(docs.repartition(5), shard_tokens=50_000)
    np.testing.assert_array_equal(
        refit_model.network.parameters, model.network.parameters
    )


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trained = MaskedLanguageModel.fit(docs.filter("doc_id % 5 != 0"))
    untrained = MaskedLanguageModel(
        trained.vocabulary,
        WindowNetwork.untrained(NetworkShape(), trained.vocabulary.counts),
    )
    score_cols = [
        model.score(spark, "text").log_likelihood for model in (trained, untrained)
    ]
    assert (
        np.mean(
            [
                score > baseline
                for score, baseline in docs.filter("doc_id % 5 = 0")
                .select(*score_cols)
                .collect()
            ]
        )
        > 0.9
    )


def test_scores_every_row_without_truncation(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "One, two... THREE", random_text(0, 200_000)]
    write_parquet(
        tmp_path / "documents.parquet",
        [*enumerate(texts), (None, "x"), (3, "x")],
        DOCS_SCHEMA,
    )
    rows = score_fluency(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 2
    token_counts = {row.doc_id: row.n_tokens for row in rows}
    assert [token_counts[doc_id] for doc_id in (0, 1, 2, 3, None)] == [0, 0, 0, 1, 1]
    assert (token_counts[len(texts) - 2], token_counts[len(texts) - 1]) == (5, 200_000)
    for row in rows:
        if row.n_tokens:
            assert row.log_likelihood < 0 and 1 < row.perplexity < math.inf
        else:
            assert (row.log_likelihood, row.perplexity) == (0, None)


def test_tokens_meeting_min_count_get_unique_ids(spark):
    text = " ".join(f"word{i}" for i in range(70_000))
    model = MaskedLanguageModel.fit(documents(spark, [text] * 5))
    ids = model.vocabulary.encode(pa.array([text]))[1]
    assert len(ids) == len(np.unique(ids)) == 70_000


def test_character_order_affects_score_of_out_of_vocabulary_word(spark):
    texts = [
        " ".join(f"the {i:06}abcdefing" for i in range(start, 20_000, 20))
        for start in range(20)
    ]
    model = MaskedLanguageModel.fit(documents(spark, texts))
    # The words and their scrambled forms are synthetic test data.
    original, *scrambled = scores(
        spark,
        model,
        [f"the 019019019{stem}ing" for stem in ("abcdef", "defabc", "fedcba")],
    )
    assert all(
        original.log_likelihood > score.log_likelihood + 5 for score in scrambled
    )


def test_rare_words_have_distinct_encodings_and_subword_counts_match_encoding(spark):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        random_text(0, 5000),
        random_text(0, 300, "bb"),
    ]
    vocabulary = MaskedLanguageModel.fit(documents(spark, texts)).vocabulary
    words = {
        *random_text(1, 500).split(),
        *random_text(1, 500, "cc").split(),
        "ab cde",
        "abcde",
        "a b",
        "ab",
        "\x00",
        "\x00\x00",
    }
    assert len(
        {vocabulary.encode(pa.array([word]))[1].tobytes() for word in words}
    ) == len(words)
    ids = vocabulary.encode(pa.array(texts))[1]
    np.testing.assert_array_equal(
        np.bincount(ids, minlength=len(vocabulary.counts)), vocabulary.counts
    )


def forked_network(n_ids=60):
    network = WindowNetwork.untrained(TINY_SHAPE, 1000 // np.arange(1, n_ids + 1))
    network.parameters[:] = np.random.default_rng(1).normal(
        0, 0.5, network.parameters.shape
    )
    return network


def test_ids_sharing_slots_start_at_unigram_probabilities_and_stay_normalised():
    counts = 1000 // np.arange(1, 61)
    ids = np.array([[40, token, 50] for token in range(60)]).ravel()
    bounds = np.arange(0, 181, 3)
    probabilities = np.exp(
        WindowNetwork.untrained(TINY_SHAPE, counts).log_probabilities(ids, bounds)[1::3]
    )
    np.testing.assert_allclose(probabilities, counts / counts.sum(), rtol=0.1)
    assert np.exp(
        forked_network().log_probabilities(ids, bounds)[1::3]
    ).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("shift", [-200, 200])
def test_probabilities_are_invariant_to_large_logit_shifts(shift):
    ids = np.arange(TINY_SHAPE.n_ids)
    bounds = np.array([0, TINY_SHAPE.n_ids])
    shifted = random_network()
    shifted.parameters[0, -TINY_SHAPE.n_classes - TINY_SHAPE.n_ids :] += shift
    expected = random_network().log_probabilities(ids, bounds)
    np.testing.assert_allclose(
        shifted.log_probabilities(ids, bounds), expected, atol=1e-3
    )


def test_training_step_with_shared_slots_follows_numerical_gradient():
    ids = np.random.default_rng(0).integers(1, 30, 60)
    bounds = np.array([0, 25, 60])
    before = forked_network(30)
    after = forked_network(30)
    after.train(ids, bounds, learning_rate=0.01)
    numerical_grad = np.zeros(before.parameters.shape)
    for index in np.ndindex(numerical_grad.shape):
        for sign in (1, -1):
            perturbed = WindowNetwork(
                TINY_SHAPE, before.parameters.copy(), before.paths
            )
            perturbed.parameters[index] += sign * 0.01
            numerical_grad[index] += (
                sign * perturbed.log_probabilities(ids, bounds).sum(dtype=float) / 0.02
            )
    active_cols = np.linalg.norm(numerical_grad, axis=0) > 0.05
    step = (after.parameters - before.parameters)[:, active_cols]
    grad = numerical_grad[:, active_cols]
    assert active_cols[TINY_SHAPE.n_ids - 30 :].sum() > 12
    assert (
        (step * grad).sum(axis=0)
        > 0.999 * np.linalg.norm(step, axis=0) * np.linalg.norm(grad, axis=0)
    ).all()


@pytest.mark.parametrize("sent_as", [np.float32, np.float16])
def test_sparse_parameter_mixing_matches_dense_averaging_up_to_rounding(
    spark, monkeypatch, sent_as
):
    monkeypatch.setattr(masked_lm, "_SENT_AS", sent_as)
    monkeypatch.setattr(masked_lm, "_FAN_IN", 2)
    shards = [
        np.random.default_rng(shard).integers(1, 30_000, 500 * shard, np.int32)
        for shard in range(10)
    ]
    mixed, expected = forked_network(30_000), 0
    for ids in shards:
        shard_network = forked_network(30_000)
        shard_network.train(ids, np.array([0, len(ids)]), 0.2)
        expected = expected + shard_network.parameters * len(ids) / sum(
            map(len, shards)
        )
    rows = [(shard, 0, ids.tobytes()) for shard, ids in enumerate(shards)]
    rows = spark.createDataFrame(rows, "shard int, draw bigint, ids binary")
    masked_lm._run_parameter_mixing_round(
        mixed, spark.sparkContext.broadcast(mixed.paths), rows, len(shards), 0.2
    )
    # Allow half a ULP each for the initial parameters, the shard bundle and two levels of averaging,
    # and the same again for the sums.
    tolerance = 2 * (np.finfo(sent_as).eps + np.finfo(np.float32).eps)
    np.testing.assert_allclose(
        mixed.parameters, expected, rtol=tolerance, atol=tolerance
    )


def test_encoding_avoids_binary_search_for_most_tokens(spark, monkeypatch):
    words = sorted(f"word{i}" for i in range(20_000))
    vocabulary = Vocabulary.count(
        documents(spark, [" ".join(words)]).select("text"), min_count=1
    )
    search_sizes = []
    original_searchsorted = np.searchsorted

    def searchsorted_spy(keys, lookup_keys):
        search_sizes.append(len(lookup_keys))
        return original_searchsorted(keys, lookup_keys)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    assert vocabulary.encode(pa.array([" ".join(words)]))[1].tolist() == list(
        range(1, 20_001)
    )
    assert sum(search_sizes) < len(words) / 10


def test_fingerprint_lookup_handles_bucket_collisions_and_boundary_values():
    known_keys = [*range(2, 200, 2), 2**63, *range(2**64 - 100, 2**64 - 2, 3)]
    ids = {key: len(known_keys) - index for index, key in enumerate(known_keys)}
    vocabulary = Vocabulary(
        np.array(known_keys, np.uint64),
        np.array([*ids.values()], np.int32),
        np.ones(len(known_keys) + 1),
    )
    lookup_keys = [*range(210), 2**62, 2**63, 2**63 + 1, *range(2**64 - 110, 2**64)]
    assert vocabulary._look_up(np.array(lookup_keys, np.uint64)).tolist() == [
        ids.get(key, -1) for key in lookup_keys
    ]


def test_new_network_columns_are_cache_line_aligned():
    networks = [
        WindowNetwork.untrained(NetworkShape(), np.ones(n_ids))
        for n_ids in range(5000, 5008)
    ]
    assert all(
        network.parameters.ctypes.data % 64 == 0 and network.parameters.strides[1] == 64
        for network in networks
    )


def test_forward_pass_keeps_only_one_logits_matrix_in_memory():
    shape = NetworkShape(n_classes=256, class_size=256, radius=1, width=2)
    network = WindowNetwork.untrained(shape, np.ones(shape.n_ids))
    ids = np.arange(3 * window_network._BATCH_SIZE)
    tracemalloc.start()
    try:
        network.log_probabilities(ids, np.array([0, len(ids)]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.75 * window_network._BATCH_SIZE * shape.class_size * 4


def test_batched_scores_match_unbatched_scores():
    network = forked_network()
    ids = np.random.default_rng(0).integers(1, 60, 9000)
    bounds = np.arange(0, 9001, 100)
    unbatched = [
        network.log_probabilities(ids[start:end], np.array([0, 100]))
        for start, end in pairwise(bounds)
    ]
    np.testing.assert_allclose(
        network.log_probabilities(ids, bounds), np.concatenate(unbatched), rtol=1e-5
    )


def test_large_logits_do_not_overflow_during_training():
    network = forked_network()
    ids = np.random.default_rng(0).integers(1, 60, 20_000)
    network.train(ids, np.array([0, len(ids)]), learning_rate=50)
    assert (
        np.abs(network.parameters).max() > 100 and np.isfinite(network.parameters).all()
    )
