"""Exact deduplication using composable polynomial fingerprints, verified by chunk-level comparison."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatrack.functions.sql import CUMULATIVE_FRAME, exprs, over
from seatrack.llm.batches import (
    split_batches_by_bytes,
    get_flat_bytes,
    get_lowercase_bytes,
    map_batches,
    to_binary_array,
)
from seatrack.operators.rows import union_by_name
from seatrack.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ["n_bytes", "hash_0", "hash_1"]
# Duplicate rows contribute the same chunks again, so sums over chunks are divided by this count.
_REPEAT_COUNT_EXPR = "count_if(chunk_no = 0)"
_CHUNK_SCHEMA = "chunk_no BIGINT, chunk BINARY"
# Groups are salted into buckets of about this size for comparison, with the canonical document replicated to each.
_DOCUMENTS_PER_SALT = 64


@dataclass(frozen=True)
class PolynomialHashSettings:
    """Settings for a text's fingerprint: its length and, for two base/prime pairs, sum(byte[i] * base ** i) % prime.

    A chunk starting at byte ``i`` contributes its hash times ``base ** i`` to the text's hash, so chunks
    can be hashed independently and summed in any order. Primes are below 2 ** 31 and chunks are at most 4 MB,
    which keeps every sum within 64 bits.
    """

    chunk_bytes: int = 64 * 1024
    bases: tuple[int, int] = (950_706_376, 1_343_714_438)
    primes: tuple[int, int] = (2_147_483_647, 2_147_483_629)

    def __post_init__(self):
        if not (0 < self.chunk_bytes <= 2**22 and max(self.primes) < 2**31):
            raise ValueError(
                "Chunks must have 1 byte to 4 MB, and primes must be below 2 ** 31"
            )

    def hashed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each ``chunk`` with its length, its two hashes and their positional multipliers."""
        powers = self._powers()
        for batch in batches:
            data, offsets = get_flat_bytes(batch["chunk"])
            hashes = (
                np.array(
                    [
                        powers[:, : end - start] @ data[start:end]
                        for start, end in pairwise(offsets)
                    ]
                )
                % self.primes
            )
            chunk_starts = [
                chunk_no * self.chunk_bytes
                for chunk_no in batch["chunk_no"].to_pylist()
            ]
            batch = batch.drop_columns("chunk").append_column(
                "n_bytes", pa.array(np.diff(offsets))
            )
            for k, (base, prime) in enumerate(zip(self.bases, self.primes)):
                batch = batch.append_column(f"hash_{k}", pa.array(hashes[:, k]))
                batch = batch.append_column(
                    f"shift_{k}",
                    pa.array([pow(base, start, prime) for start in chunk_starts]),
                )
            yield batch

    def _powers(self) -> np.ndarray:
        powers = np.ones((2, 1), np.int64)
        while (num_powers := powers.shape[1]) < self.chunk_bytes:
            multipliers = [
                [pow(base, num_powers, prime)]
                for base, prime in zip(self.bases, self.primes)
            ]
            powers = np.hstack(
                [powers, powers * multipliers % np.array(self.primes)[:, None]]
            )
        return powers


def find_exact_duplicates(
    documents: DataFrame,
    hash_settings: PolynomialHashSettings = PolynomialHashSettings(),
) -> DataFrame:
    """Group rows whose full ``text`` is identical after lowercasing A-Z. Null text is treated as empty.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` in its group),
    ``group_size``, ``kept``, the ``text_sha256`` of the normalised text for manifests, and a ``version``
    that distinguishes different texts with the same id. Exactly one row per group is kept, even with
    duplicate rows or ids. A null id sorts lowest.

    Matching fingerprints only identify candidate groups. Each member is compared with the canonical document,
    and mismatches are regrouped among themselves, so a hash collision adds run time but never drops a document.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    texts = _select_texts(documents)
    pending = materialize(compute_fingerprints(documents, hash_settings))
    verified_dfs = []
    while True:
        candidates = materialize(
            pending.join(_find_duplicate_groups(pending), _FINGERPRINT_COLUMNS, "left")
        )
        collisions = materialize(
            _find_hash_collisions(
                candidates.filter("n_texts > 1"), texts, hash_settings.chunk_bytes
            )
        )
        if collisions.isEmpty():
            break
        verified = materialize(pending.join(collisions, "row_no", "left_anti"))
        verified_dfs.append(
            verified.join(
                _find_duplicate_groups(verified), _FINGERPRINT_COLUMNS, "left"
            )
        )
        pending = materialize(pending.join(collisions, "row_no", "left_semi"))
    return (
        union_by_name(*verified_dfs, candidates)
        .selectExpr("*", "explode(sequence(1, repeats)) AS repeat")
        .selectExpr(
            "doc_id",
            "IF(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(group_size, repeats) AS group_size",
            "repeat = 1 AND coalesce(keeper.row_no = row_no, true) AS kept",
            "text_sha256",
            "version",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame,
    hash_settings: PolynomialHashSettings = PolynomialHashSettings(),
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their original columns."""
    dedup_results = find_exact_duplicates(documents, hash_settings)
    canonical_keys = dedup_results.filter("kept").selectExpr(
        "doc_id AS kept_id", "version AS kept_version"
    )
    keyed_documents = _select_texts(documents, "struct(*) AS document").drop("text")
    join_condition = "doc_id <=> kept_id AND version = kept_version"
    # The window keys match Spark's rewritten null-safe join keys, so dropping duplicate rows needs no extra shuffle.
    row_number_expr = f"row_number() {over(['coalesce(doc_id, 0)', 'isnull(doc_id)', 'version'], ['version'])} AS place"
    return (
        keyed_documents.join(canonical_keys, exprs(join_condition), "left_semi")
        .selectExpr("*", row_number_expr)
        .filter("place = 1")
        .select("document.*")
    )


def compute_fingerprints(
    documents: DataFrame,
    hash_settings: PolynomialHashSettings = PolynomialHashSettings(),
) -> DataFrame:
    """Return one row per distinct id and text, with its fingerprint, occurrence count (``repeats``) and a unique ``row_no``."""
    texts = _select_texts(documents)
    size = hash_settings.chunk_bytes
    key_schema = f"{texts.drop('text').schema.toNullable().toDDL()}, text_sha256 STRING"
    hash_schema = f"{key_schema}, chunk_no BIGINT, n_bytes BIGINT, hash_0 BIGINT, shift_0 BIGINT, hash_1 BIGINT, shift_1 BIGINT"
    # Single-chunk texts are hashed map-side. Chunks of longer texts are repartitioned across all tasks.
    split_chunks = partial(_split_into_chunks, size=size, digest=True)
    is_short = f"octet_length(text) <= {size}"
    short_text_hashes = map_batches(
        texts.filter(is_short),
        lambda batches: hash_settings.hashed(split_chunks(batches)),
        hash_schema,
    )
    long_text_chunks = map_batches(
        texts.filter(f"NOT {is_short}"), split_chunks, f"{key_schema}, {_CHUNK_SCHEMA}"
    )
    long_text_hashes = map_batches(
        long_text_chunks.repartition("doc_id", "version", "chunk_no"),
        hash_settings.hashed,
        hash_schema,
    )
    hash_aggs = [
        f"bigint(sum(hash_{k} * shift_{k} % {prime}) DIV {_REPEAT_COUNT_EXPR} % {prime}) AS hash_{k}"
        for k, prime in enumerate(hash_settings.primes)
    ]
    return (
        short_text_hashes.unionByName(long_text_hashes)
        .groupBy("doc_id", "version", "text_sha256")
        .agg(
            *exprs(
                f"{_REPEAT_COUNT_EXPR} AS repeats",
                f"sum(n_bytes) DIV {_REPEAT_COUNT_EXPR} AS n_bytes",
                *hash_aggs,
            )
        )
        .selectExpr("*", "monotonically_increasing_id() AS row_no")
    )


def _select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    text_expr = "coalesce(string(text), '')"
    return documents.selectExpr(
        "doc_id",
        f"xxhash64({text_expr}) AS version",
        f"{text_expr} AS text",
        *extra_exprs,
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], size: int, digest: bool = False
) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into normalised chunks, optionally adding its SHA-256 digest. Empty text yields one chunk."""
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = get_lowercase_bytes(batch["text"])
        batch = batch.drop_columns("text")
        if digest:
            digests = [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ]
            batch = batch.append_column("text_sha256", pa.array(digests))
        chunk_counts = np.maximum(1, -(-np.diff(offsets) // size))
        row_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
        chunk_numbers = (
            np.arange(len(row_indices))
            - (np.cumsum(chunk_counts) - chunk_counts)[row_indices]
        )
        chunks = to_binary_array(
            data, np.append(offsets[row_indices] + chunk_numbers * size, len(data))
        ).cast(pa.binary())
        yield batch.take(row_indices).append_column(
            "chunk_no", pa.array(chunk_numbers)
        ).append_column("chunk", chunks)


def _find_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """Return fingerprints shared by multiple rows, materialized so Spark can split skewed groups when joining back."""
    group_aggs = [
        "count(*) AS n_texts",
        "sum(repeats) AS group_size",
        "max(struct(doc_id, version, row_no)) AS keeper",
    ]
    return materialize(
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(*exprs(*group_aggs))
        .filter("n_texts > 1")
    )


def _find_hash_collisions(
    members: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the ``row_no`` of members that differ from their group's canonical document (``keeper``) in any chunk."""
    num_salts_expr = f"(n_texts DIV {_DOCUMENTS_PER_SALT} + 1)"
    salted_members = members.selectExpr(
        "doc_id AS member_id",
        "version AS member_version",
        "row_no",
        "keeper.row_no AS keeper",
        f"explode(IF(row_no = keeper.row_no, sequence(0, {num_salts_expr} - 1), array(pmod(hash(row_no), {num_salts_expr})))) AS lane",
    )
    salted_texts = texts.join(
        salted_members, exprs("doc_id <=> member_id AND version = member_version")
    )
    chunks = map_batches(
        salted_texts.select("row_no", "keeper", "lane", "text"),
        partial(_split_into_chunks, size=chunk_bytes),
        f"row_no BIGINT, keeper BIGINT, lane BIGINT, {_CHUNK_SCHEMA}",
    )
    canonical_chunk_expr = f"first(chunk) {over(['keeper', 'lane', 'chunk_no'], ['row_no != keeper'], CUMULATIVE_FRAME)}"
    return (
        chunks.selectExpr("row_no", f"chunk != {canonical_chunk_expr} AS differs")
        .filter("differs")
        .select("row_no")
    )
