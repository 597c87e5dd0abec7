"""Test exact deduplication against a simple group-by reference, including fingerprint collisions."""

import hashlib
from collections import Counter, defaultdict

import pytest

from seatrack.llm import queries, queries_sql
from seatrack.llm.exact_dedup import (
    PolynomialHashSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.compare import assert_same_rows, records
from tests.llm.corpus import documents, fetch_sql_rows, words

LONG_TEXT = " ".join(words(1, 30_000))
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "Copy",
            "cOPY",
            "copy ",
            "ypoc",
            "Éa",
            "éa",
            "ÉA",
            "\x00",
            "\x00\x00",
        ]
    ),
    *enumerate(
        [LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT[:-1] + "!", "!" + LONG_TEXT[1:]], 20
    ),
    (4, "cOPY"),
    (4, "another text under a used id"),
    (None, "copy"),
    (None, "only without an id"),
    (None, "only without an id"),
]
HASH_CONFIGS = {
    "usual": PolynomialHashSettings(),
    "tiny chunks": PolynomialHashSettings(chunk_bytes=50),
    "all collide": PolynomialHashSettings(primes=(1, 1)),
}


@pytest.mark.parametrize("name", HASH_CONFIGS)
def test_duplicate_groups_match_reference_grouping(spark, name):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    expected = Counter()
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: 1 if doc_id is None else -doc_id)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    ids, texts = zip(*ROWS)
    actual = find_exact_duplicates(documents(spark, texts, ids), HASH_CONFIGS[name])
    assert Counter(row[:5] for row in actual.collect()) == expected


def test_combined_chunk_hashes_equal_full_text_hash(spark):
    hash_settings = PolynomialHashSettings(chunk_bytes=7)
    text = LONG_TEXT[:500]
    (row,) = compute_fingerprints(
        documents(spark, [text, text], [1, 1]), hash_settings
    ).collect()
    expected_hashes = [
        sum(
            byte * pow(base, offset, prime) for offset, byte in enumerate(text.encode())
        )
        % prime
        for base, prime in zip(hash_settings.bases, hash_settings.primes)
    ]
    assert [row.repeats, row.n_bytes, row.hash_0, row.hash_1] == [
        2,
        500,
        *expected_hashes,
    ]


def test_detects_hash_collisions_in_any_bucket_of_large_group(spark):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id", "IF(id % 500 = 7, 'other', 'usual') AS text"
    )
    groups = (
        find_exact_duplicates(df, HASH_CONFIGS["all collide"])
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert sorted(groups.collect()) == [(2_507, 6, 6), (2_999, 2_994, 2_994)]


def test_keeps_one_row_per_group_with_all_columns(spark):
    df = documents(spark, ["a", "A", "b", "b", "c", None], [1, 2, 3, 3, None, 5])
    deduplicated = drop_exact_duplicates(df)
    assert deduplicated.columns == df.columns
    expected = [(2, "A"), (3, "b"), (None, "c"), (5, None)]
    assert Counter(row[:3] for row in deduplicated.collect()) == Counter(
        (*row, "extra") for row in expected
    )
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_duplicate_groups_match_reference_sql(spark, sample_data):
    actual = queries.exact_duplicate_groups(spark, str(sample_data / "sf0.01"))
    assert_same_rows(
        records(actual),
        fetch_sql_rows(sample_data / "sf0.01", queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
    )
