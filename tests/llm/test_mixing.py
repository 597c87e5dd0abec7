"""Tests for source mixing against iterative reference implementations of targets and quota apportionment."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from seatrack.llm import queries
from seatrack.llm.mixing import (
    fixed_weights,
    mix_sources,
    resample_documents,
    cyclic_weights,
)
from tests.llm.corpus import documents, setting
from tests.made_up import create_df


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while weights:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in weights if shares[name] > 3 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(rows: list, expected_sizes: list[tuple]) -> None:
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        expected_sizes
    )
    sizes = Counter()
    sampled_sizes = Counter()
    partial_docs = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        partial_docs[row.source] += bool(row.size and row.taken % row.size)
    targets = compute_expected_targets(sizes)
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    assert all(
        abs(sampled_sizes[name] - target) <= 64 and partial_docs[name] <= 2
        for name, target in targets.items()
    )


def test_source_mix_query_meets_targets(spark, sample_data):
    rows = pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], row["source"], len(row["text"].encode().split()))
        for row in rows
    ]
    assert_meets_targets(
        queries.source_mix(spark, str(sample_data / "sf0.01")).collect(), expected
    )


def test_mix_with_skew_caps_and_edge_cases_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 500 + ["B", "a", "é", "\U0001f6a2", "～", None] * 25 + ["A"]
    rows = [
        (n, "word one\t" * rng.randint(1, 90), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", "a"),
        (900, None, "empty"),
        (901, " \n", "empty"),
    ]
    rows.append((902, "w " * 30_000, "hot"))
    docs_df = create_df(
        spark, "doc_id BIGINT, text STRING, source STRING", rows
    ).selectExpr("*", "0 AS size", "0 AS lane")
    mixed_rows = mix_sources(
        docs_df, cyclic_weights(5, 2, 1), shard_blocks=100
    ).documents.collect()
    assert_meets_targets(
        mixed_rows,
        [(n, source, len((text or "").encode().split())) for n, text, source in rows],
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        repartitioned_rows = mix_sources(
            docs_df.repartition(5), cyclic_weights(5, 2, 1)
        ).documents.collect()
    assert Counter(repartitioned_rows) == Counter(mixed_rows)


def test_indexes_and_weights_many_sources_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (n, f"host{n % 3_000}" if n else None, int(rng.paretovariate(1.2) * 10))
        for n in range(4_000)
    ]
    docs_df = create_df(spark, "doc_id BIGINT, source STRING, n_words BIGINT", rows)
    partition_ids = set()

    def weights_spy(sources_df):
        weighted_df = cyclic_weights(5, 2, 1)(sources_df)
        partition_ids.update(
            row.task
            for row in weighted_df.selectExpr(
                "*", "spark_partition_id() AS task"
            ).collect()
        )
        return weighted_df

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        mixed_rows = mix_sources(
            docs_df, weights_spy, size="n_words", block_tokens=16
        ).documents.collect()
    assert len(partition_ids) > 1
    assert_meets_targets(mixed_rows, rows)


def test_shard_quotas_follow_sainte_lague_apportionment(spark):
    weights = {"a": 53, "b": 24, "c": 11, "d": 11, "e": 1}
    docs_df = spark.range(600).selectExpr("id AS doc_id", "chr(97 + id % 6) AS source")
    mix = mix_sources(
        docs_df,
        fixed_weights(weights),
        size="25",
        share=1 / 3,
        block_tokens=50,
        shard_blocks=7,
    )
    allocated_blocks, expected = Counter(), Counter()
    for block_idx in range(100):
        source = max(
            weights, key=lambda name: weights[name] / (2 * allocated_blocks[name] + 1)
        )
        allocated_blocks[source] += 1
        expected[block_idx // 7, source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected
    token_counts = defaultdict(int)
    for span in mix.spans.collect():
        token_counts[span.shard, span.source] += span.n_tokens
    assert token_counts == {key: 50 * blocks for key, blocks in expected.items()}


def test_seed_determines_which_documents_are_sampled(spark):
    docs_df = documents(spark, ["a b c d"] * 110).selectExpr(
        "*", "IF(doc_id < 10, 'rare', 'common') AS source"
    )
    samples = []
    for seed in (1, 2):
        resampled_df = resample_documents(
            docs_df, mix_sources(docs_df, cyclic_weights(1), block_tokens=4, seed=seed)
        )
        copy_counts = Counter(row.doc_id for row in resampled_df.collect())
        assert resampled_df.columns == docs_df.columns
        assert Counter(
            (doc_id < 10, count) for doc_id, count in copy_counts.items()
        ) == {(True, 3): 10, (False, 1): 80}
        samples.append(copy_counts)
    assert samples[0] != samples[1]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, texts):
    mix = mix_sources(
        documents(spark, texts).selectExpr("*", "'a' AS source"), cyclic_weights(1)
    )
    assert [(row.size, row.target, row.taken) for row in mix.documents.collect()] == [
        (0, 0, 0)
    ] * len(texts)
