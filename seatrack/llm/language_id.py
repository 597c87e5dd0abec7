"""Language identification using error-correcting output codes (ECOC) over character n-grams."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from seatrack.llm.batches import (
    to_code_points,
    build_case_folding_table,
    map_texts,
    share,
    decode_texts,
    iter_word_batches,
)
from seatrack.operators.rows import first_per, top_n_per_group
from seatrack.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
# Excerpt lengths in words. Training texts are augmented with excerpts to calibrate the classifiers on short inputs.
_EXCERPT_WORDS = (1, 1, 2, 2, 3, 3, 5, 5, 8, 20)
_EPOCHS = 2
_LEARNING_RATE = 0.7


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with one binary classifier per bit of the language codewords.

    ``codewords`` holds +1 or -1, indexed by (language, bit). ``weights`` holds the classifier weights,
    indexed by (bit, n-gram bucket). ``reliability`` holds each classifier's relative training accuracy,
    indexed by (language, bit); each row sums to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using loss-weighted decoding with logistic loss."""
        distance = (
            np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        )
        distance += (
            np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        )
        # Two codewords differ in about half of their bits, so twice the distance is on the log-odds scale.
        odds = np.exp(-2 * (distance - distance.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame, max_training_rows: int = 2000, seed: int = 0
) -> LanguageModel:
    """Train a model on the deduplicated rows that have a non-null ``lang`` and at least one letter in ``text``.

    Samples up to ``max_training_rows`` full texts, with an equal quota per language and a minimum of one
    each. Sampling uses a hash of the text, so it is independent of row order and partitioning.
    Executors reduce the texts to n-gram counts, and the classifiers are fitted to those on the driver.
    """
    shared_fold_table = share(labelled_df.sparkSession, _build_letter_table())
    with scratch_scope():
        examples = map_texts(
            _sample_training_rows(labelled_df, max_training_rows, seed),
            lambda texts: _build_training_examples(texts, shared_fold_table.value),
            "buckets ARRAY<BINARY>, strengths ARRAY<BINARY>",
            keep=["lang", "draw"],
            batch_bytes=2**20,
        ).toArrow()
    rows = examples.sort_by([("lang", "ascending"), ("draw", "ascending")]).to_pylist()
    language_ids = {
        language: i for i, language in enumerate(sorted({row["lang"] for row in rows}))
    }
    labels = np.array(
        [language_ids[row["lang"]] for row in rows for _ in row["buckets"]], int
    )
    features = [
        (np.frombuffer(buckets, np.uint16), np.frombuffer(values, np.float32))
        for row in rows
        for buckets, values in zip(row["buckets"], row["strengths"])
    ]
    rng = np.random.default_rng(seed)
    codewords = _generate_codewords(len(language_ids), rng)
    weights = _fit_classifiers(features, codewords[labels], rng)
    n_correct = np.ones(codewords.shape)
    for label, (buckets, values) in zip(labels, features):
        n_correct[label] += (values @ weights[buckets]) * codewords[label] > 0
    return LanguageModel(
        tuple(language_ids),
        codewords,
        weights.T.copy(),
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    min_odds: float = 2.0,
) -> DataFrame:
    """Return the ``keep`` columns plus the predicted language of each row's full ``text``, without a shuffle.

    ``lang_pred`` is the language with the nearest codeword, with ties broken by name, and ``score`` is
    its probability. ``ambiguous`` is true unless that language is at least ``min_odds`` times as likely
    as the runner-up. If the text is null or has no letters, or the model has no languages, the
    prediction is ``und`` with score 0 and is flagged as ambiguous. Duplicate rows get the same prediction.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    shared_state = share(documents_df.sparkSession, (model, _build_letter_table()))
    return map_texts(
        documents_df,
        lambda texts: _predict_languages(texts, *shared_state.value, min_odds),
        "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN",
        keep,
    )


def _sample_training_rows(
    labelled_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    valid_df = labelled_df.filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    ).selectExpr("string(lang) AS lang", f"xxhash64({seed}, text) AS draw", "text")
    hashes_df = materialize(valid_df.select("lang", "draw").distinct())
    counts_df = materialize(hashes_df.groupBy("lang").count())
    quota = max(1, max_rows // max(1, counts_df.count()))
    # Hashes are uniform, so even a dominant language can be prefiltered to about twice its quota before ranking.
    prefilter_expr = f"draw / {2.0**64}D + 0.5 <= (2 * {quota} + 50) / count"
    sampled_keys_df = top_n_per_group(
        hashes_df.join(counts_df, "lang").filter(prefilter_expr),
        ["lang"],
        ["draw"],
        quota,
    )
    return first_per(
        valid_df.join(broadcast(sampled_keys_df), ["lang", "draw"], "left_semi"),
        ["lang", "draw"],
        ["draw"],
    )


def _build_letter_table() -> np.ndarray:
    return build_case_folding_table(r"\p{L}")


def _hash_ngrams(
    texts: Sequence[str], fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets indexed by length and position (0 for no n-gram), and each text's start offset.

    An n-gram is a sequence of lowercased letters that may include the word boundary on either side.
    """
    code_points, text_offsets = to_code_points(texts)
    letters = np.append(fold_table[code_points], np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
    size = len(code_points)
    buckets = np.zeros((_MAX_NGRAM_LENGTH, size), np.uint16)
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    has_letter = np.zeros(size, bool)
    for shift in range(_MAX_NGRAM_LENGTH):
        last_chars = letters[shift : shift + size]
        hashes = (hashes ^ (hashes >> np.uint32(15)) ^ last_chars) * np.uint32(
            0x9E3779B1
        )
        has_letter |= last_chars > 0
        buckets[shift] = np.maximum(hashes >> np.uint32(32 - _BUCKET_BITS), 1) * (
            within_word & has_letter
        )
        if shift:
            within_word &= last_chars > 0
    return buckets, text_offsets


def _build_training_examples(texts: pa.Array, fold_table: np.ndarray) -> list[pa.Array]:
    """Build sparse feature vectors (n-gram buckets and scaled counts) for each text and each of its excerpts."""
    all_buckets, all_values = [], []
    for text in decode_texts(texts):
        ngrams, text_offsets = _hash_ngrams([text, *_iter_excerpts(text)], fold_table)
        all_buckets.append([])
        all_values.append([])
        for example in (ngrams[:, start:end] for start, end in pairwise(text_offsets)):
            buckets, counts = np.unique(example[example > 0], return_counts=True)
            if len(buckets):
                all_buckets[-1].append(buckets.tobytes())
                all_values[-1].append(
                    (counts / math.sqrt(counts.sum())).astype(np.float32).tobytes()
                )
    return [
        pa.array(column, pa.list_(pa.binary())) for column in (all_buckets, all_values)
    ]


def _iter_excerpts(text: str) -> Iterator[str]:
    words = text.split()
    for i, length in enumerate(_EXCERPT_WORDS):
        start = i * len(words) // len(_EXCERPT_WORDS)
        yield " ".join(words[start : start + length])


def _generate_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Generate codewords with one bit per binary split of the languages, sampling up to about 10 log2(n) splits."""
    index_bits = max(1, n_languages - 1).bit_length()
    # Start with the binary encoding of each language's index to guarantee unique codewords.
    index_splits = np.arange(n_languages) >> np.arange(index_bits)[:, None] & 1
    splits = np.vstack(
        [index_splits, rng.integers(0, 2, (200 * index_bits, n_languages))]
    )
    distinct_splits = dict.fromkeys(
        tuple(split) for split in splits ^ splits[:, :1] if split.any()
    )
    bits = list(distinct_splits)[: 10 * index_bits] or [(0,) * n_languages]
    return 1 - 2 * np.array(bits, np.float32).T


def _fit_classifiers(
    features: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit logistic regressions for all bits at once with AdaGrad. Return weights indexed by (bucket, bit)."""
    weights = np.zeros((2**_BUCKET_BITS, targets.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 0.01)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(features)):
            (buckets, values), target = features[i], targets[i]
            active_weights = weights[buckets]
            gradient = np.outer(
                values, (target - np.tanh(values @ active_weights / 2)) / 2
            )
            squared_grad_sums[buckets] = updated_sums = (
                squared_grad_sums[buckets] + gradient**2
            )
            weights[buckets] = active_weights + _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
    return weights


def _predict_languages(
    texts: pa.Array, model: LanguageModel, fold_table: np.ndarray, min_odds: float
) -> list:
    weight_sums = np.zeros((len(texts), len(model.weights)))
    ngram_counts = np.zeros(len(texts))
    for batch in iter_word_batches(texts):
        ngrams, word_offsets = _hash_ngrams(decode_texts(batch.distinct), fold_table)
        text_offsets = np.flatnonzero(np.diff(batch.text, prepend=-1))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.add.reduceat(values, word_offsets[:-1], dtype=float)[batch.index],
                text_offsets,
            )

        ngram_counts[batch.text[text_offsets]] += sum_per_text(
            np.count_nonzero(ngrams, axis=0)
        )
        ngrams = ngrams.astype(np.intp)
        for bit, weights in enumerate(model.weights):
            weight_sums[batch.text[text_offsets], bit] += sum_per_text(
                weights[ngrams].sum(axis=0)
            )

    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    ambiguous = np.ones(len(texts), bool)
    if model.languages:
        has_letter = ngram_counts > 0
        probabilities = model.probabilities(
            weight_sums[has_letter] / np.sqrt(ngram_counts[has_letter, None])
        )
        second_best, best = np.sort(np.pad(probabilities, ((0, 0), (1, 0))), axis=1)[
            :, -2:
        ].T
        predictions[has_letter] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_letter], ambiguous[has_letter] = best, best < min_odds * second_best
    return [pa.array(predictions, pa.string()), scores, ambiguous]
