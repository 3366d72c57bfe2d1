"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. Each bit defines a binary split of the
languages, learned by a linear classifier over hashed character n-grams. A text is decoded to the
codeword with the lowest loss, with each bit weighted by its measured reliability for that language.
Codewords differ in about half their bits, so the prediction tolerates some classifier errors.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, segment_sums
from shelfcast.llm.tasks import hash_to_uniform, cache_per_worker
from shelfcast.llm.text import iter_text_chunks, sanitize_text
from shelfcast.session import materialize_to_parquet

UNDETERMINED = "und"
PREDICTION_TYPE = (
    "struct<lang: string, score: double, ambiguous: boolean, rejected: boolean>"
)
# Bounds the model size, since there are `_NUM_BUCKETS` values per language and per bit.
MAX_LANGUAGES = 512

_LONGEST_NGRAM, _BUCKET_BITS = 4, 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC language classifier. `codewords` and `reliability` are (languages, bits); `weights` is (bits, buckets)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, docs_per_language: int = 10_000
    ) -> "LanguageIdentifier":
        """Train on the full `text` and the `lang` label of up to roughly `docs_per_language` rows per language.

        Rows are sampled by text hash, and those with no label or no letters are dropped. Texts are
        deduplicated so that a large group of duplicates cannot inflate the sample or dominate its
        language. Empty input yields a model with no languages that labels every text undetermined.
        """
        examples = labelled_df.select(
            sanitize_text().alias("text"), F.col("lang").cast("string")
        )
        examples = examples.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        distinct_counts = examples.groupBy("lang").agg(F.approx_count_distinct("text"))
        class_sizes = dict(
            distinct_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(class_sizes) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
        code_matrix = codewords(len(class_sizes))
        untrained = cls(
            list(class_sizes),
            code_matrix,
            np.zeros((0, _NUM_BUCKETS), np.float32),
            np.ones(code_matrix.shape),
        )
        if len(class_sizes) < 2:
            return untrained

        examples = examples.select(
            "text",
            (F.array_position(F.lit(list(class_sizes)), F.col("lang")) - 1).alias(
                "language"
            ),
        )
        sample_fraction = F.get(
            F.lit([docs_per_language / size for size in class_sizes.values()]),
            F.col("language").cast("int"),
        )
        sample = materialize_to_parquet(
            examples.filter(hash_to_uniform("text") < sample_fraction).distinct(),
            "language-sample",
        )
        identifier = replace(
            untrained,
            weights=_fit_bit_classifiers(
                _count_ngrams(sample, len(class_sizes)), code_matrix
            ),
        )
        return replace(identifier, reliability=identifier._measure_bits(sample))

    def guess(
        self, spark: SparkSession, text: Column | str, min_score_gap: float = 0.2
    ) -> Column:
        """Predict the `lang` of the nearest codeword, with a `score` from 0 to 1.

        Null text or text without letters yields `und` and a score of 0. A prediction is `ambiguous`
        if the top two scores differ by less than `min_score_gap`, and `rejected` if it is ambiguous
        or the text has no letters. Ties resolve to the first language.
        """
        get_identifier = cache_per_worker(spark, lambda: self)

        @F.arrow_udf(PREDICTION_TYPE)
        def guess_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches, 2**18):
                yield get_identifier()._guess(texts, min_score_gap)

        return guess_language(sanitize_text(text))

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier margin per text and bit. The sign is the predicted bit; the magnitude reflects confidence."""
        sums = np.zeros((len(self.weights), len(texts)))
        letters, offsets = _extract_letters(texts)
        for buckets in _hash_ngrams(letters, offsets):
            for bit, weights in enumerate(self.weights):
                sums[bit] += segment_sums(weights.take(buckets), offsets, np.float32)
        return (sums / np.sqrt(np.diff(offsets))).T

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return scores per text and language, as a softmax over the codewords' negated weighted logistic losses."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        is_set = self.codewords > 0
        losses = (
            loss_if_set @ (self.reliability * is_set).T
            + loss_if_clear @ (self.reliability * ~is_set).T
        )
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def _guess(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Prepend two zero columns as placeholders for `und` and its runner-up.
        scores = np.pad(
            self.decode(self.margins(texts)) * has_letter[:, None], [(0, 0), (2, 0)]
        )
        runner_up, best = np.sort(scores)[:, -2:].T
        ambiguous = (best > 0) & (best - runner_up < min_score_gap)
        lang = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        columns = [lang, *map(pa.array, [best, ambiguous, ambiguous | ~has_letter])]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "ambiguous", "rejected"]
        )

    def _measure_bits(self, sample: DataFrame) -> np.ndarray:
        """Return each bit classifier's accuracy per language, normalized to a mean of 1 per language."""

        def count_correct(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_counts = np.zeros(self.codewords.shape)
            for chunk in iter_text_chunks(batches, 2**18):
                labels = chunk["language"].to_numpy()
                np.add.at(
                    partial_counts,
                    labels,
                    self.margins(chunk["text"]) * self.codewords[labels] > 0,
                )
            yield pa.record_batch(
                {"cell": np.arange(partial_counts.size), "n": partial_counts.ravel()}
            )

        correct_counts = (
            _sum_partial_counts(sample, count_correct, self.codewords.shape) + 1
        )
        return correct_counts / correct_counts.mean(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: exhaustive for up to 6 languages, else the best separated of 200 random 10 log2(n)-bit codes."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    ).astype(int)


def _fit_bit_classifiers(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Fit Naive Bayes log-odds per bit, with the decision boundary midway between the two classes' closest languages."""
    profiles = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = _SMOOTHING * (profiles.mean(axis=0) + 1 / _NUM_BUCKETS)
    weights = np.zeros((code_matrix.shape[1], _NUM_BUCKETS), np.float32)
    for bit, is_set in enumerate(code_matrix.T > 0):
        log_odds = np.log(
            (profiles[is_set].mean(axis=0) + background)
            / (profiles[~is_set].mean(axis=0) + background)
        )
        expected_scores = profiles @ log_odds
        weights[bit] = (
            log_odds
            - (expected_scores[is_set].min() + expected_scores[~is_set].max()) / 2
        ) * counts.any(axis=0)
    return weights


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2**21):
            for language in chunk["language"].unique():
                letters, offsets = _extract_letters(
                    chunk["text"].filter(pc.equal(chunk["language"], language))
                )
                counts = sum(
                    np.bincount(buckets, minlength=_NUM_BUCKETS)
                    for buckets in _hash_ngrams(letters, offsets)
                )
                nonzero_buckets = np.flatnonzero(counts[1:]) + 1
                yield pa.record_batch(
                    {
                        "cell": language.as_py() * _NUM_BUCKETS + nonzero_buckets,
                        "n": counts[nonzero_buckets].astype(float),
                    }
                )

    return _sum_partial_counts(sample, count_partition, (n_languages, _NUM_BUCKETS))


def _sum_partial_counts(
    sample: DataFrame, count_fn, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate the per-cell partial sums emitted by `count_fn` into a dense matrix."""
    cells = (
        sample.mapInArrow(count_fn, "cell bigint, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        cells["cell"].to_numpy(), cells["n"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of letters and marks, and per-text offsets.

    A single 0 replaces each run of other characters and delimits both ends of each text.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lowercase_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_table).tolist():
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    letters = lowercase_table.take(code_points)
    drop_mask = (letters | np.roll(letters, 1)) == 0
    drop_mask[offsets[:-1]] = False
    return letters[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _hash_ngrams(letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per n-gram length, the hash bucket at each start position. N-grams crossing a text boundary get bucket 0."""
    hashes = np.zeros_like(letters)
    for lookahead in range(_LONGEST_NGRAM):
        hashes = (
            hashes + np.roll(letters, -lookahead) + np.uint32(lookahead << 21)
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        for distance_from_end in range(1, lookahead + 1):
            buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = 0
        yield buckets
