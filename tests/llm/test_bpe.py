"""Test that the BPE transducer matches tiktoken and that decoding restores the original text."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seatrack.llm import bpe, queries
from seatrack.llm.transducers import MergeTransducer, IncrementalUtf8Decoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.made_up import create_df


@pytest.fixture(scope="module")
def ranks_file():
    return queries.tokenizer_file(queries.ENCODING_RANKS)


def read_ranks(path) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codec_and_library(request):
    path = queries.tokenizer_file(request.param)
    return bpe.Codec.from_file(path), build_tiktoken_encoding(read_ranks(path))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text(" \n\t'stdrel01-=.  éß日本語🚢", max_size=60), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_unicode_scripts(ranks_file):
    # A contraction is split into its own piece only after a letter, a digit or a space.
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}'s 1{character}0" for character in characters]
    ids = bpe.Codec.from_file(ranks_file).encode(pa.array(texts)).to_pylist()
    reference = build_tiktoken_encoding(read_ranks(ranks_file))
    assert (
        sum(
            actual != reference.encode_ordinary(text)
            for actual, text in zip(ids, texts)
        )
        == 0
    )


@pytest.mark.parametrize("seed", range(10))
def test_random_ranks_match_tiktoken_when_transition_table_overflows(seed):
    rng = random.Random(seed)
    merged = [bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(40)]
    tokens = [bytes([byte]) for byte in range(256)] + merged
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    transducer = MergeTransducer(ranks, max_transitions=25)
    reference = build_tiktoken_encoding(ranks)
    for length in range(60):
        piece = bytes(rng.choices(b"abc", k=length))
        assert transducer.encode(piece) == reference.encode_ordinary(piece.decode())


def test_lookahead_is_bounded_for_long_pieces(ranks_file):
    transducer = MergeTransducer(read_ranks(ranks_file))
    for piece in (b"a" * 100_000, b"-" * 100_000, "".join(words(2, 2_000)).encode()):
        transducer.encode(piece)
    assert transducer.lookahead() < 256


def test_merge_cache_stays_small_relative_to_transition_table(ranks_file):
    ranks = read_ranks(ranks_file)
    transducer = MergeTransducer(ranks)
    reference = build_tiktoken_encoding(ranks)
    assert all(
        transducer.encode(word.encode()) == reference.encode_ordinary(word)
        for word in words(3, 20_000)
    )
    assert len(transducer._merged) < len(transducer._transitions) / 10


@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe6\xed\xf0\xf4\xff"),
            max_size=4,
        ).map(bytes)
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_emits_character_on_its_last_token(ranks_file):
    codec = bpe.Codec.from_file(ranks_file)
    (ids,) = codec.encode(pa.array(["🚢"])).to_pylist()
    assert list(codec.stream(np.array(ids)[:, None])) == ["", "", "🚢", ""]


def test_dataframe_encoding_round_trips(spark, ranks_file):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[3:6], " 🚢".join(words(1, 9_000))]
    encoded = bpe.encode(documents(spark, texts).coalesce(1), ranks_file)
    rows = sorted(bpe.decode(encoded, ranks_file, keep=encoded.columns).collect())
    reference = build_tiktoken_encoding(read_ranks(ranks_file))
    assert rows == [
        (doc_id, reference.encode_ordinary(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert bpe.round_trip(documents(spark, []), ranks_file).collect() == []


def test_invalid_tokens_decode_to_replacement_characters(spark, ranks_file):
    lead_byte_id = read_ranks(ranks_file)[b"\xc3"]
    id_lists = [None, [], [64, None, -5, 10**6, lead_byte_id]]
    df = create_df(spark, "doc_id INT, token_ids ARRAY<INT>", list(enumerate(id_lists)))
    assert sorted(bpe.decode(df, ranks_file).collect()) == [
        (0, ""),
        (1, ""),
        (2, "a" + "�" * 4),
    ]


def test_document_digests_match_reference(spark, sample_data, ranks_file):
    reference = build_tiktoken_encoding(read_ranks(ranks_file))
    expected = []
    for row in pq.read_table(sample_data / "sf0.001/documents.parquet").to_pylist():
        ids = np.array(reference.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        queries.bpe_round_trip(spark, str(sample_data / "sf0.001")).collect()
    ) == sorted(expected)
