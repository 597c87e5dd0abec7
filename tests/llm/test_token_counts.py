"""Tests that token counts match the reference tokenizer libraries run on unsplit texts."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatrack.llm import queries
from seatrack.llm.batches import split_batches_by_bytes, iter_word_batches
from seatrack.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words


def make_reference_token_counter(name: str):
    path = str(queries.tokenizer_file(name))
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_with_small_batches(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:6],
        " ".join(words(1, 30_000)),
        " ".join(EDGE_CASE_TEXTS[1:]),
    ]
    counts_df = count_tokens(
        documents(spark, texts).coalesce(1),
        queries.tokenizer_file(name),
        batch_bytes=4096,
    )
    reference_counter = make_reference_token_counter(name)
    assert sorted(counts_df.collect()) == [
        (n, len((t or "").encode()), reference_counter(t or ""))
        for n, t in enumerate(texts)
    ]


def test_counts_long_text_without_spaces_in_chunks(spark):
    rng = random.Random(4)
    alphabets = [
        "日本語のテキスト。",
        "the-ring",
        "ab\n\t🚢e\u0301",
        ["  ", "▁", "=", "the", "<s>", "0"],
        "a",
        ["  "],
    ]
    texts = ["".join(rng.choices(alphabet, k=60_000)) for alphabet in alphabets]
    texts.append(" ".join(texts))
    counts_df = count_tokens(
        documents(spark, texts), queries.tokenizer_file(queries.COUNTING_TOKENIZER)
    )
    reference_counter = make_reference_token_counter(queries.COUNTING_TOKENIZER)
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        reference_counter(text) for text in texts
    ]


def test_token_counts_query_flags_documents_over_limit(spark, sample_data):
    reference_counter = make_reference_token_counter(queries.COUNTING_TOKENIZER)
    rows = pq.read_table(sample_data / "sf0.001/documents.parquet").to_pylist()
    counts_df = queries.token_counts(spark, str(sample_data / "sf0.001")).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert sorted(counts_df.collect()) == sorted(
        (row["doc_id"], n := reference_counter(row["text"]), n > 4096) for row in rows
    )


def test_handles_empty_input_and_passthrough_column_name_collision(spark):
    tokenizer_path = queries.tokenizer_file(queries.COUNTING_TOKENIZER)
    counts_df = count_tokens(
        documents(spark, []), tokenizer_path, keep=["doc_id", "n_tokens"]
    )
    assert (counts_df.columns, counts_df.collect()) == (
        ["doc_id", "n_bytes", "n_tokens"],
        [],
    )


def test_splits_batches_by_byte_size():
    batch = pa.record_batch(
        {"text": ["x" * 9] * 300 + ["y" * 5_000] + [None] * 10 + ["z" * 99] * 30}
    )
    chunks = list(split_batches_by_bytes([batch], "text", limit=1_000))
    assert pa.concat_batches(chunks) == batch
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[1:]) <= 1_000
        for chunk in chunks
    )


@given(st.lists(st.text(" a\n ▁é日"), max_size=5), st.integers(1, 20))
def test_word_batches_round_trip_to_original_texts(texts, limit):
    reconstructed = [""] * len(texts)
    for batch in iter_word_batches(pa.array(texts, pa.string()), limit):
        for text_idx, word_idx in zip(batch.text, batch.index, strict=True):
            reconstructed[text_idx] += batch.distinct[word_idx].as_py().decode()
    assert reconstructed == texts
