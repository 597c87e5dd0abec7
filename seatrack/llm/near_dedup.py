"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from seatrack.functions.sql import exprs, over
from seatrack.llm.batches import (
    split_batches_by_bytes,
    get_flat_bytes,
    map_batches,
    map_texts,
    to_binary_array,
)
from seatrack.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from seatrack.operators.graph import connected_components
from seatrack.operators.rows import union_by_name
from seatrack.sources.scratch import materialize

# Approximate shingles per verification block. The clamped weight bounds a block's set count from above and below.
_BLOCK_SHINGLES = 500_000
_WEIGHT = "least(greatest(size, 100), 100000)"
# Leader blocks are small because each extra block costs only one more copy of the leader's set.
_LEADER_BLOCK_SHINGLES = 10_000
# Approximate shingles per shard when counting shingle frequencies.
_SHARD_SHINGLES = 500_000
_PARCEL_SCHEMA = "shard BIGINT, records BINARY"


@dataclass(frozen=True)
class SimilaritySettings:
    """The Jaccard threshold and LSH parameters for near-duplicate detection.

    The false negative rate for a pair at the threshold is about ``(1 - threshold ** band_rows) ** bands``,
    or 5 in a million with the defaults. It is much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"{self} needs positive sizes and a percentage")

    def links(self, overlap, size, other_size):
        """Return whether sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents into connected components of near duplicates, using word shingles of their full ``text``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Text that is null or has no words
    matches nothing. Rows with the same ID form a single node with the edges of all their texts. Rows with
    a null ID are never grouped and are always kept.

    LSH buckets are never expanded into all pairs. Identical shingle sets are deduplicated first, and a
    document is pruned from a bucket if too few of its shingles occur elsewhere. The rest are verified
    against the bucket's leader, its most representative member. Only those left outside the leader's
    component are compared with the other members, in blocks. Every match is verified on the full shingle
    sets, and no bucket is capped or skipped.
    Empty input produces no rows, and extra columns are ignored regardless of their names.
    """
    signatures = materialize(_compute_document_signatures(documents, similarity))
    signatures_with_id = signatures.filter("doc_id IS NOT NULL")
    agg_exprs = [
        "min(doc_id) AS node",
        "first(n_shingles) AS n_shingles",
        "first(buckets) AS buckets",
    ]
    distinct_sets = materialize(
        signatures_with_id.groupBy("set_key").agg(
            *exprs(*agg_exprs, "xxhash64(set_key) AS set_id")
        )
    )
    components = _find_duplicate_components(
        documents,
        distinct_sets,
        _build_same_id_edges(signatures_with_id, distinct_sets),
        similarity,
    )
    set_components = distinct_sets.join(components, "node", "left")
    labels = materialize(
        set_components.selectExpr("set_key", "coalesce(component, node) AS label")
    )
    return (
        signatures.join(labels, "set_key", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "IF(doc_id IS NULL, NULL, coalesce(label, doc_id)) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    duplicate_ids = materialize(
        find_near_duplicates(documents, similarity).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_document_signatures(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def compute_signature_columns(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(
                shingle_sets, similarity.bands * similarity.band_rows, similarity.seed
            ),
            similarity.bands,
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1, dtype=np.int32) * similarity.bands,
            band_keys.ravel(),
        )
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
            buckets,
        ]

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    schema = "n_shingles BIGINT, set_key BINARY, buckets ARRAY<BIGINT>"
    signatures = map_texts(texts, compute_signature_columns, schema, ["doc_id"])
    # Key empty sets by document ID so that they never match another document.
    return signatures.withColumn(
        "set_key", expr("IF(n_shingles = 0, binary(string(doc_id)), set_key)")
    )


def _build_same_id_edges(signatures: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Build edges connecting different texts that share a document ID."""
    id_reuse_flags = signatures.groupBy("doc_id").agg(
        *exprs("min(xxhash64(set_key)) != max(xxhash64(set_key)) AS reused")
    )
    reused_id_rows = signatures.join(
        id_reuse_flags.filter("reused"), "doc_id", "left_semi"
    )
    return reused_id_rows.join(distinct_sets, "set_key").select("doc_id", "node")


def _find_duplicate_components(
    documents: DataFrame,
    distinct_sets: DataFrame,
    known_edges: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the ``component`` of each connected ``node``. A node is the smallest document ID for a shingle set."""
    bucket_entries = distinct_sets.filter("n_shingles > 0").selectExpr(
        "explode(buckets) AS bucket", "node", "set_id"
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = materialize(bucket_entries.join(shared_buckets, "bucket", "left_semi"))
    shingle_sets = materialize(
        _compute_candidate_shingles(documents, candidates, similarity)
    )
    members = _prune_bucket_members(candidates, shingle_sets, similarity)
    initial_components = materialize(
        connected_components(
            _verify_candidates(
                _build_leader_blocks(members), shingle_sets, similarity
            ).union(known_edges)
        )
    )

    labelled_members = materialize(
        members.join(initial_components, "node", "left").withColumn(
            "label", coalesce("component", "node")
        )
    )
    merged_components = materialize(
        connected_components(
            _verify_candidates(
                _build_cross_component_blocks(labelled_members),
                shingle_sets,
                similarity,
            )
        )
    )
    remapped = initial_components.join(
        merged_components.toDF("component", "merged"), "component", "left"
    )
    newly_connected = merged_components.join(initial_components, "node", "left_anti")
    return remapped.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).unionByName(newly_connected)


def _compute_candidate_shingles(
    documents: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute ``shingles`` from the text of each candidate ``set_id``, to avoid storing them for non-candidates."""

    def compute_shingle_columns(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        return [
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
            pa.array([shingles.tobytes() for shingles in shingle_sets]),
        ]

    candidate_nodes = candidates.select("node").distinct()
    texts = documents.selectExpr("bigint(doc_id) AS node", "text").join(
        candidate_nodes, "node", "left_semi"
    )
    deduplicated_texts = texts.selectExpr(
        "text", f"NOT text <=> lag(text) {over(['node'], ['text'])} AS is_new"
    ).filter("is_new")
    shingle_sets = map_texts(
        deduplicated_texts,
        compute_shingle_columns,
        "set_key BINARY, shingles BINARY",
        [],
    )
    return shingle_sets.selectExpr(
        "xxhash64(set_key) AS set_id", "length(shingles) DIV 8 AS size", "shingles"
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size``, its ``shared`` shingle count and their occurrences in other sets (``echoes``)."""
    n_shards = (
        shingle_sets.selectExpr("sum(size)").first()[0] or 0
    ) // _SHARD_SHINGLES + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "shingles"):
            data, offsets = get_flat_bytes(batch["shingles"])
            yield _pack_records(
                n_shards,
                data.view(np.int64),
                np.repeat(batch["set_id"].to_numpy(), np.diff(offsets) // 8),
            )

    def compute_partial_counts(shard: pa.Table) -> pa.Table:
        shingles, set_ids = _unpack_records(shard, width=2)
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        other_counts = counts[inverse] - 1
        set_counts = _sum_by_key(
            *np.stack([set_ids, np.ones_like(other_counts), other_counts])[
                :, other_counts > 0
            ]
        )
        return pa.table(_pack_records(n_shards, *set_counts))

    def merge_partial_counts(shard: pa.Table) -> pa.Table:
        return pa.table(
            _sum_by_key(*_unpack_records(shard, width=3)),
            names=["set_id", "shared", "echoes"],
        )

    shared_counts = (
        map_batches(
            shingle_sets.select("set_id", "shingles"),
            partition_shingles,
            _PARCEL_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(compute_partial_counts, _PARCEL_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            merge_partial_counts, "set_id BIGINT, shared BIGINT, echoes BIGINT"
        )
    )
    partial_stats = union_by_name(
        shared_counts, shingle_sets.selectExpr("set_id", "size", "0L AS shared")
    )
    return partial_stats.groupBy("set_id").agg(
        *exprs("max(size) AS size", "sum(shared) AS shared", "sum(echoes) AS echoes")
    )


def _pack_records(
    n_shards: int, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Shard records of 64-bit integers by key and pack each shard into one row, which is far cheaper to shuffle."""
    shard_ids = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    shards, starts = np.unique(shard_ids[order], return_index=True)
    records = np.column_stack([keys, *values])[order]
    packed = to_binary_array(
        records.ravel(), np.append(starts, len(records)) * records.shape[1]
    )
    return pa.record_batch(
        {"shard": shards.astype(np.int64), "records": packed.cast(pa.binary())}
    )


def _unpack_records(packed: pa.Table, width: int) -> np.ndarray:
    return (
        get_flat_bytes(packed["records"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, width)
        .T
    )


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return [
        unique_keys,
        *(np.bincount(inverse, column).astype(np.int64) for column in values),
    ]


def _prune_bucket_members(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep bucket members with enough shared shingles to reach the threshold, and add their bucket's ``leader``.

    This eliminates buckets caused by a passage quoted in many unrelated documents. The leader is the member
    with the highest mean shingle frequency, which in a cluster of near duplicates is closest to the original.
    """
    counts = _count_shared_shingles(shingle_sets)
    eligible_sets = counts.filter(
        similarity.links(counts["shared"], counts["size"], counts["shared"])
    )
    members = materialize(candidates.join(eligible_sets, "set_id"))
    leader_expr = "min(struct(-echoes / size AS rank, node, set_id, size)) AS leader"
    bucket_stats = members.groupBy("bucket").agg(
        *exprs(leader_expr, "min(size) AS smallest", "count(*) AS n_members")
    )
    with_leader = members.join(
        materialize(bucket_stats.filter("n_members > 1")), "bucket"
    )
    eligible_members = with_leader.filter(
        similarity.links(
            with_leader["shared"], with_leader["size"], with_leader["smallest"]
        )
    )
    return materialize(
        eligible_members.select("bucket", "node", "set_id", "size", "leader")
    )


def _build_leader_blocks(members: DataFrame) -> DataFrame:
    """Build blocks that compare each leader once with every other member of the buckets it leads."""
    non_leaders = materialize(
        members.filter("set_id != leader.set_id").drop("bucket").distinct()
    )
    n_blocks_expr = f"sum({_WEIGHT}) DIV ({_LEADER_BLOCK_SHINGLES} + 4 * max({_WEIGHT})) + 1 AS n_blocks"
    leaders = materialize(non_leaders.groupBy("leader").agg(*exprs(n_blocks_expr)))
    member_rows = non_leaders.join(leaders, "leader").selectExpr(
        "xxhash64(leader.set_id, pmod(set_id, n_blocks)) AS block",
        "set_id",
        "node AS label",
        "false AS probes",
    )
    leader_rows = leaders.selectExpr(
        "leader", "explode(sequence(0, n_blocks - 1)) AS number"
    ).selectExpr(
        "xxhash64(leader.set_id, number) AS block",
        "leader.set_id",
        "leader.node AS label",
        "true AS probes",
    )
    return member_rows.unionByName(leader_rows)


def _build_cross_component_blocks(labelled_members: DataFrame) -> DataFrame:
    """Build blocks that compare members outside a bucket's largest component with all other bucket members.

    Leaders are excluded because they have already been compared with every member. Buckets with identical
    members are deduplicated.
    """
    members = labelled_members.filter("set_id != leader.set_id").select(
        "bucket", "set_id", "size", "label"
    )
    weight_expr = f"sum({_WEIGHT}) AS weight"
    component_stats = members.groupBy("bucket", "label").agg(
        *exprs(weight_expr, "bit_xor(set_id) AS roster")
    )
    agg_exprs = [
        "max(struct(weight, label)) AS main",
        "sum(weight) AS weight",
        "bit_xor(roster) AS roster",
    ]
    multi_component_buckets = (
        component_stats.groupBy("bucket")
        .agg(*exprs(*agg_exprs))
        .filter("weight > main.weight")
        .dropDuplicates(["roster"])
    )
    buckets = multi_component_buckets.selectExpr(
        "bucket",
        "main.label AS main_label",
        f"(weight - main.weight) DIV {_BLOCK_SHINGLES} + 1 AS n_outer",
        f"IF(weight < {_BLOCK_SHINGLES}, 0, main.weight DIV {_BLOCK_SHINGLES} + 1) AS n_inner",
    )
    # Members outside the largest component go in the first n_outer parts, and the largest component in the rest.
    # Each block pairs an outer part with any part.
    part_expr = "IF(label = main_label AND n_inner > 0, n_outer + pmod(set_id, n_inner), pmod(set_id, n_outer)) AS part"
    return (
        members.join(materialize(buckets), "bucket")
        .selectExpr("*", part_expr)
        .selectExpr(
            "*",
            "explode(sequence(0, IF(part < n_outer, n_outer + n_inner, n_outer) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS block",
            "set_id",
            "label",
            "label != main_label AND part <= other AS probes",
        )
    )


def _verify_candidates(
    block_assignments: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return edges between the ``label`` of each probe set and the labels of similar sets in its ``block``.

    The edges are materialized because the connected components step also runs Python. Two Python steps in one
    task need two workers per core, and the executor keeps them all alive, each loading the models of later jobs.
    """

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        edges = []
        for _, block in groupby(rows, itemgetter(0)):
            _, labels, probe_flags, shingles = zip(*block)
            edges += _find_spanning_edges(
                labels,
                probe_flags,
                [np.frombuffer(buffer, np.uint64) for buffer in shingles],
                similarity,
            )
            if len(edges) >= 10_000:
                yield pa.record_batch(list(np.array(edges).T), names=["one", "other"])
                edges = []
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
        )

    block_rows = block_assignments.join(shingle_sets, "set_id").select(
        "block", "label", "probes", "shingles"
    )
    blocks = block_rows.repartition("block").sortWithinPartitions("block")
    return materialize(map_batches(blocks, verify_blocks, "one BIGINT, other BIGINT"))


def _find_spanning_edges(
    labels: tuple,
    probe_flags: tuple,
    shingle_sets: list[np.ndarray],
    similarity: SimilaritySettings,
) -> list[tuple]:
    """Run union-find on one block and return only the edges that merge two components, at most one per set."""
    roots, edges = np.array(labels), []
    for probe, candidates in _prefix_filter_candidates(
        np.flatnonzero(probe_flags), shingle_sets, similarity
    ):
        probe_shingles = shingle_sets[probe]
        batch_size = 8
        # One match merges a whole component, so verify in small batches and skip candidates already connected.
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            sizes = np.array([len(shingle_sets[candidate]) for candidate in batch])
            batch_shingles = np.concatenate(
                [shingle_sets[candidate] for candidate in batch]
            )
            is_shared = (
                probe_shingles[np.searchsorted(probe_shingles[:-1], batch_shingles)]
                == batch_shingles
            )
            overlaps = np.add.reduceat(
                is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
            )
            for candidate in batch[
                similarity.links(overlaps, len(probe_shingles), sizes)
            ]:
                min_root, max_root = sorted(roots[[probe, candidate]])
                if min_root != max_root:
                    roots[roots == max_root] = min_root
                    edges.append((max_root, min_root))
    return edges


def _prefix_filter_candidates(
    probes: np.ndarray, shingle_sets: list[np.ndarray], similarity: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the indices of its candidate matches in the block, using prefix filtering.

    With shingles sorted by ascending frequency, the first shingle shared by two similar sets must come early
    enough for the remainder of both to reach the threshold. Only those prefixes need to be looked up.
    """
    if len(probes) <= 2:
        yield from ((probe, np.arange(len(shingle_sets))) for probe in probes)
        return
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    _, inverse, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    frequency_ranks = np.argsort(np.argsort(counts))[inverse]
    sorted_ranks = np.sort(set_indices * len(counts) + frequency_ranks) % len(counts)
    suffix_lengths = np.cumsum(sizes)[set_indices] - np.arange(len(set_indices))
    in_prefix = similarity.links(
        suffix_lengths, sizes[set_indices], np.maximum(suffix_lengths, sizes.min())
    )
    set_indices = set_indices[in_prefix]
    sorted_ranks = sorted_ranks[in_prefix]
    postings = set_indices[np.argsort(sorted_ranks)]
    posting_offsets = np.append(0, np.cumsum(np.bincount(sorted_ranks)))
    for probe in probes:
        prefix = sorted_ranks[slice(*np.searchsorted(set_indices, [probe, probe + 1]))]
        is_candidate = np.zeros(len(shingle_sets), bool)
        for start, end in zip(
            posting_offsets[prefix].tolist(), posting_offsets[prefix + 1].tolist()
        ):
            is_candidate[postings[start:end]] = True
        yield probe, np.flatnonzero(is_candidate)
