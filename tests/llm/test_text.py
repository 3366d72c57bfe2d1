import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.text import Words, iter_text_chunks, window_fingerprints
from shelfcast.llm.word_cache import WordCache

TEXTS = st.lists(st.none() | st.text("ab\x00é \n ", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_split_on_whitespace_and_fingerprints_match_only_for_equal_words(texts):
    expected = [re.findall(rb"\S+", (text or "").encode()) for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokens = words.spellings().to_pylist()
    assert tokens == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = words.fingerprints().tolist()
    assert (
        len(set(hashes))
        == len(set(tokens))
        == len(set(zip(hashes, tokens, strict=True)))
    )


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 14))
@settings(deadline=None, database=None)
def test_fingerprints_match_only_for_equal_windows(values, length):
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    hashes = window_fingerprints(np.array(values, np.uint64), length, seed=1).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_chunking_preserves_order_and_does_not_split_texts():
    texts = ["a" * size for size in (0, 500, 3, 3, 90, 0, 1000)] + [None]
    chunks = list(iter_text_chunks([pa.array(texts), pa.array([], pa.string())], 100))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts


def test_word_cache_returns_same_ids_after_exceeding_capacity():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [list(word.encode()[1:]) for word in words]

    cache = WordCache(encode, max_bytes=3000)
    rng = np.random.default_rng(0)
    for _ in range(30):
        words = [str(number).encode() for number in rng.zipf(1.3, 200)]
        ids, bounds = cache.encode(pa.array(words))
        assert [
            bytes(token_ids.tolist()) for token_ids in np.split(ids, bounds[1:-1])
        ] == [word[1:] for word in words]
    assert cache_misses.count("1") == 1
    assert len(cache_misses) > len(set(cache_misses))
