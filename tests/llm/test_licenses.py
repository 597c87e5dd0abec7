"""Tests for patience alignment and license notice detection in synthetic texts."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatrack.llm import queries
from seatrack.llm.license_texts import TEMPLATES
from seatrack.llm.licenses import scan_licenses
from seatrack.llm.patience import align
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words

MIT = next(template for name, template in TEMPLATES if name == "MIT")


def longest_common_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous = lengths.copy()
        for j, right_word in enumerate(right, 1):
            lengths[j] = (
                previous[j - 1] + 1
                if left_word == right_word
                else max(previous[j], lengths[j - 1])
            )
    return lengths[-1]


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(template, template)) == len(template)


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_of_unique_words_matches_longest_common_subsequence(text, template):
    assert len(align(text, template)) == longest_common_length(text, template)


def test_aligns_gaps_on_locally_unique_words():
    text = "x the y A z the w B".split()
    template = "the A the B".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3)]


def scan(spark, texts: list, **options) -> list[list]:
    return [
        row.notices
        for row in sorted(scan_licenses(documents(spark, texts), **options).collect())
    ]


def test_detects_each_template_with_correct_license_and_offsets(spark):
    prefix = "🚢 é " + " ".join(words(1, 30)) + "\n"
    texts = [
        f"{prefix}{template.upper()}\n{' '.join(words(2, 30))}"
        for _, template in TEMPLATES
    ]
    expected = [
        [(name, 1.0, len(prefix), len(prefix) + len(template.rstrip("./")))]
        for name, template in TEMPLATES
    ]
    assert scan(spark, texts) == expected


def test_detects_modified_repeated_and_trailing_notices(spark):
    modified_text = (
        MIT.replace("free of charge", "gratis")
        .replace("any person", "any living person")
        .replace("\n", "\n # ")
    )
    long_text = " of the ".join(words(3, 20_000)) + " Released under the MIT License."
    multi_license_text = "All rights reserved. " * 3 + "Licensed under CC BY-NC 4.0."
    (modified_notice,), (trailing_notice,), repeated_notices = scan(
        spark, [modified_text, long_text, multi_license_text]
    )
    assert (modified_notice.license, modified_notice.coverage) == (
        "MIT",
        pytest.approx(0.965, abs=0.005),
    )
    assert (
        long_text[trailing_notice.start : trailing_notice.end]
        == "Released under the MIT License"
    )
    assert [notice.license for notice in repeated_notices] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 3 + ["CC-BY-NC-4.0"]


def test_ignores_scattered_reordered_and_truncated_license_text(spark):
    filler = " ".join(words(4, 9))
    texts = [
        *EDGE_CASE_TEXTS,
        f" {filler} ".join(MIT.split()),
        " ".join(sorted(MIT.split())),
        MIT[: len(MIT) // 2],
    ]
    assert scan(spark, texts) == [[]] * len(texts)
    assert scan(spark, []) == []


def test_custom_templates_break_ties_by_name(spark):
    templates = [("b", "do as you like"), ("a", "Do as you like!"), ("wordless", "?")]
    assert (
        scan(spark, ["do as you like"] * 2, templates=templates)
        == [[("a", 1.0, 0, 14)]] * 2
    )


def test_license_notices_query_detects_licenses_in_sample_documents(spark, sample_data):
    license_by_phrase = {
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
        "Public License, version 3": "GPL-3.0",
    }
    license_by_phrase |= {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: " AND ".join(
            sorted(
                name
                for phrase, name in license_by_phrase.items()
                if phrase in row["text"]
            )
        )
        for row in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    }
    rows = queries.license_notices(spark, str(sample_data / "sf0.01")).collect()
    assert {row.doc_id: row.licenses for row in rows} == expected and any(
        expected.values()
    )
