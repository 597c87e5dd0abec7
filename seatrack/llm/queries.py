"""Corpus queries that run the LLM operators with production settings on the tables in a data directory."""

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seatrack.llm import bpe
from seatrack.llm.batches import get_flat_bytes
from seatrack.llm.chat import format_chats, turns_to_events
from seatrack.llm.exact_dedup import find_exact_duplicates
from seatrack.llm.html_text import extract_main_text
from seatrack.llm.language_id import identify_languages, train_language_model
from seatrack.llm.licenses import scan_licenses
from seatrack.llm.mixing import mix_sources, cyclic_weights
from seatrack.llm.near_dedup import find_near_duplicates
from seatrack.llm.neighbours import find_nearest_neighbours
from seatrack.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
DIGESTS_SCHEMA = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_chats(
        turns_to_events(read_corpus_table(spark, data_dir, "conversations"))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license notice, if any, and the names of all its licenses."""
    best_notice = "try_element_at(filter(notices, notice -> notice.coverage = array_max(notices.coverage)), 1) AS best"
    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .selectExpr("*", best_notice)
        .selectExpr(
            "doc_id",
            "best.license",
            "coalesce(best.coverage, 0) AS coverage",
            "best.start AS notice_start",
            "best.end AS notice_end",
            "bigint(size(notices)) AS n_notices",
            "array_join(array_sort(array_distinct(notices.license)), ' AND ') AS licenses",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix the size of the corpus."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS)
    ).documents


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "version"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "crc32(binary(string(doc_id))) % 3 <=> 1 AS held_out", "text", "lang"
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model, keep=["doc_id", "held_out"])


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(
        documents,
        tokenizer_file(ENCODING_RANKS, tokenizer_dir),
        token_digests,
        DIGESTS_SCHEMA,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {name}, as an argument or in TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, name)


def token_digests(ids: pa.ListArray, decoded: pa.Array) -> list[pa.Array]:
    """Compute the ``DIGESTS_SCHEMA`` columns. Ids are hashed as little-endian 32-bit integers, texts as UTF-8."""
    digests = (
        pa.array(
            [
                hashlib.sha256(values[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )
        for values, offsets in (
            (ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()),
            get_flat_bytes(decoded),
        )
    )
    return [ids.value_lengths().cast(pa.int64()), *digests]
