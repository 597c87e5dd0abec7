"""Tests for language identification on held-out documents and synthetic languages."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from seatrack.llm import queries
from seatrack.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents
from tests.made_up import create_df


def generate_text(language: int, n_words: int, seed: int) -> str:
    """Generate text from 12 language-specific syllables. All languages share the same alphabet."""
    language_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdfgklmnprstvz")
        + language_rng.choice("aeiouéå")
        + language_rng.choice(["", "n", "s"])
        for _ in range(12)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(language, 40, seed), f"l{language}")
        for language in range(12)
        for seed in range(25)
    ]
    invalid_rows = [(None, "none"), ("123", "digits"), ("x", None)]
    return create_df(
        spark, "text STRING, lang STRING", [*rows, *rows[:1] * 500, *invalid_rows]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_training_rows=240)


def test_accuracy_on_held_out_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, str(sample_data / "sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_identifies_languages_from_full_text_and_handles_edge_cases(spark, model):
    monolingual_texts = [generate_text(language, 25, seed=99) for language in range(12)]
    mixed_language_text = generate_text(0, 300, 1) + " " + generate_text(5, 60_000, 2)
    texts = [
        *monolingual_texts,
        monolingual_texts[3].upper(),
        monolingual_texts[3],
        mixed_language_text,
        None,
        "",
        "12 34 ?!",
        "ж",
    ]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    assert [row.lang_pred for row in rows[:-1]] == [
        f"l{n}" for n in (*range(12), 3, 3, 5)
    ] + ["und"] * 3
    assert [row.ambiguous for row in rows] == [False] * 15 + [True] * 4
    assert [row.score for row in rows[15:18]] == [0, 0, 0] and rows[
        -1
    ].lang_pred in model.languages
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        train_language_model(labelled.repartition(5), max_training_rows=240).weights,
        model.weights,
    )


def test_codewords_correct_bit_errors(model):
    distances = (model.codewords[:, None] != model.codewords).sum(axis=2)
    assert distances[distances > 0].min() >= 9 and (distances == 0).sum() == len(
        model.languages
    )
    margins = 5 * model.codewords
    margins[:, :3] *= -1
    assert model.probabilities(margins).argmax(axis=1).tolist() == list(range(12))


def test_unreliable_bits_are_downweighted():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    for reliability, expected_class in [([0.5, 0.5], 1), ([0.8, 0.2], 0)]:
        model = LanguageModel(
            ("a", "b"), codewords, np.empty(0), np.array([reliability] * 2)
        )
        assert model.probabilities(margins).argmax() == expected_class


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0.0, True)), ([("word", "xx")], ("xx", 1.0, False))],
)
def test_training_with_zero_or_one_language(spark, rows, verdict):
    model = train_language_model(create_df(spark, "text STRING, lang STRING", rows))
    assert (
        identify_languages(documents(spark, ["some words"]), model).first()[1:]
        == verdict
    )
