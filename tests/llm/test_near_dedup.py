"""Tests for near-deduplication against all-pairs comparison, and for SuperMinHash against its definition."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatrack.llm import near_dedup, queries, queries_sql
from seatrack.llm.batches import splitmix64_finalise
from seatrack.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from seatrack.llm.superminhash import compute_shingle_sets, compute_signatures
from tests.compare import assert_same_rows, records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, fetch_sql_rows, words


def brute_force_near_duplicates(texts: list, ids: list) -> Counter:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
            }
        )
    component = {doc_id: doc_id for doc_id in ids}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        zip(ids, shingle_sets), 2
    ):
        can_merge = None not in (a, b) and component[a] != component[b]
        if (
            can_merge
            and shingles_a
            and 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b)
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, len(shingles), component[doc_id], doc_id == component[doc_id])
        for doc_id, shingles in zip(ids, shingle_sets)
    )


def assert_matches_brute_force(spark, texts: list, ids: list) -> None:
    assert Counter(
        map(tuple, find_near_duplicates(documents(spark, texts, ids)).collect())
    ) == brute_force_near_duplicates(texts, ids)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    base = words(1, 104)
    chain = words(2, 400)
    long_doc = words(3, 30_000)
    at_and_below_threshold = [base, base[:79], words(4, 104), words(4, 104)[:78]]
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 10)]
    texts = [
        " ".join(tokens)
        for tokens in [
            *at_and_below_threshold,
            *sliding_windows,
            long_doc,
            long_doc[:-3_000],
            long_doc[:15_000],
        ]
    ]
    texts += EDGE_CASE_TEXTS * 2 + [
        "One two",
        "one\tTWO\n",
        "two one",
        "É",
        "é",
        "a b c d e " * 9,
        "a b c d e " * 3,
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    duplicate_id_rows = [
        (900, "its first"),
        (900, "its second"),
        (800, "its first"),
        (950, "its second"),
        (900, ""),
    ]
    for doc_id, text in [
        *duplicate_id_rows,
        (ids[0], texts[0]),
        (None, texts[0]),
        (None, "alone"),
    ]:
        ids.append(doc_id)
        texts.append(text)
    assert_matches_brute_force(spark, texts, ids)


def test_splitting_large_buckets_into_blocks_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 2_500)
    monkeypatch.setattr(near_dedup, "_LEADER_BLOCK_SHINGLES", 500)
    rng = random.Random(5)
    template = words(6, 120)
    passage = words(7, 60)
    # Draw edits from a small pool so that variants share most shingles but still form many separate groups.
    variants = [
        [f"edit{n}" if n in edits else word for n, word in enumerate(template)]
        for edits in (set(rng.sample(range(4, 120, 5), 6)) for _ in range(300))
    ]
    shared_prefix_docs = [
        passage + words(100 + n, rng.randint(5, 60)) for n in range(150)
    ]
    texts = [
        " ".join(tokens)
        for tokens in [*variants, *shared_prefix_docs, *[template] * 200]
    ]
    assert_matches_brute_force(spark, texts, list(range(len(texts))))


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(
        spark,
        [" ".join(words(1, 50)), " ".join(words(1, 52)), None, None],
        [7, 3, 4, 5],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, sorted(row.doc_id for row in deduped_df.collect())) == (
        docs_df.columns,
        [3, 4, 5],
    )
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_reference_sql(spark, sample_data):
    groups_df = queries.near_duplicate_groups(spark, str(sample_data / "sf0.01"))
    assert_same_rows(
        records(groups_df),
        fetch_sql_rows(sample_data / "sf0.01", queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_shingle_sets_of_sliced_batch_match_full_batch():
    texts = pa.array([" ".join(words(seed, 20 + seed)).encode() for seed in range(40)])
    assert all(
        map(
            np.array_equal,
            compute_shingle_sets(texts[16:], 5),
            compute_shingle_sets(texts, 5)[16:],
        )
    )


def test_early_stopping_matches_minima_over_full_permutations():
    size = 16
    shingle_sets = [
        np.arange(count, dtype=np.uint64) + np.uint64(1_000 * count)
        for count in (1, 2, 9, 300)
    ]
    for shingles, signature in zip(
        shingle_sets, compute_signatures(shingle_sets, size)
    ):
        hashes = [
            splitmix64_finalise(
                shingles + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)
            ).tolist()
            for rank in range(size)
        ]
        candidates = [[] for _ in range(size)]
        for element_hashes in zip(*hashes):
            slots = list(range(size))
            for rank, hash_value in enumerate(element_hashes):
                swap_idx = rank + ((hash_value >> 32) * (size - rank) >> 32)
                slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
                candidates[slots[rank]].append((rank << 32) + hash_value % 2**32)
        assert signature.tolist() == [min(slot_values) for slot_values in candidates]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**63, (1_000, 40)).astype(np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :30]), 128)
        == compute_signatures(list(unions[:, 10:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128
