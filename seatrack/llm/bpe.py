"""Byte-level BPE encoding and decoding using a merge ranks file in the tiktoken format."""

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from seatrack.llm.batches import (
    get_flat_bytes,
    map_texts,
    share,
    decode_texts,
    iter_word_batches,
)
from seatrack.llm.transducers import MergeTransducer, IncrementalUtf8Decoder
from seatrack.llm.unicode_classes import compile_expanded_pattern

# Pre-tokenization pattern. Contractions and runs of letters, digits, symbols or whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_WINDOW = 8192
# Each worker caches the token ids of the first words it sees, up to this size. Entries are never evicted.
_CACHE_BYTES = 24 * 2**20


class Codec:
    """BPE encoder and decoder for Arrow arrays. Each worker reuses its instance and compiled states across tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Byte-level ranks must have a token for every byte")
        self._transducer = MergeTransducer(ranks)
        self._splitter = compile_expanded_pattern(SPLIT_PATTERN)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The extra entry at the end is the fallback for unknown token ids.
        self._tokens = pa.array(
            [
                id_to_token.get(rank, "�".encode())
                for rank in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, ranks_file: str | Path) -> "Codec":
        entries = (
            line.rpartition(b" ")
            for line in Path(ranks_file).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        id_chunks = [pa.array([], pa.int32())]
        token_counts = np.zeros(len(texts) + 1, np.int32)
        for words in iter_word_batches(texts):
            ids = self._recall_or_encode(words.distinct).take(words.index)
            id_chunks.append(ids.flatten())
            np.add.at(token_counts, words.text + 1, ids.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(
            np.cumsum(token_counts, dtype=np.int32), pa.concat_arrays(id_chunks)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        windows_per_text = (
            np.split(ids[start:end], range(_DECODE_WINDOW, end - start, _DECODE_WINDOW))
            for start, end in pairwise(offsets)
        )
        return pa.array(
            ["".join(self.stream(windows)) for windows in windows_per_text], pa.string()
        )

    def stream(self, windows: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode token ids incrementally. A character that spans several tokens is emitted with the last one."""
        decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._tokens) - 1
        for ids in windows:
            data, _ = get_flat_bytes(
                self._tokens.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
            )
            yield decoder.feed(data.tobytes())
        yield decoder.close()

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(decode_texts(new_words))
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= _CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Pre-tokenize and encode the words, running the transducer once per distinct pre-token."""
        pretokens = _to_list_array(
            map(self._splitter.findall, words), pa.large_binary()
        )
        distinct = pretokens.values.dictionary_encode()
        encoded = map(
            self._transducer.encode, distinct.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = _to_list_array(encoded, pa.int32()).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)


def encode(
    documents: DataFrame, ranks_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns and ``token_ids``.

    The ids match tiktoken's ordinary encoding, with no special tokens. Null or empty text produces
    an empty list, and duplicate rows are preserved. Only the driver needs access to ``ranks_file``.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    codec = _broadcast_codec(documents, ranks_file)
    return map_texts(
        documents,
        lambda texts: [codec.value.encode(texts)],
        "token_ids ARRAY<INT>",
        keep,
    )


def decode(
    encoded: DataFrame, ranks_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` and return the ``keep`` columns and ``text``.

    A null or empty list decodes to an empty string. Null ids, unknown ids and invalid UTF-8
    decode to U+FFFD.
    """
    codec = _broadcast_codec(encoded, ranks_file)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return encoded.select(
        *(name for name in keep if name != "text"),
        decode_udf("token_ids").alias("text")
    )


def round_trip(
    documents: DataFrame,
    ranks_file: str | Path,
    result_fn: Callable[[pa.ListArray, pa.Array], Sequence] = lambda ids, decoded: (
        ids,
        decoded,
    ),
    result_schema: str = "token_ids ARRAY<INT>, decoded STRING",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each ``text`` and decode its ids in one pass, with the same semantics as ``encode`` and ``decode``.

    ``result_fn`` builds the result columns from a batch's ids and decoded texts, so an audit does not
    need to transfer either out of the task.
    """
    codec = _broadcast_codec(documents, ranks_file)

    def encode_and_decode(texts: pa.Array) -> Sequence:
        ids = codec.value.encode(texts)
        return result_fn(ids, codec.value.decode(ids))

    return map_texts(documents, encode_and_decode, result_schema, keep)


def _to_list_array(lists: Iterable[list], item_type: pa.DataType) -> pa.ListArray:
    items, offsets = [], [0]
    for sublist in lists:
        items += sublist
        offsets.append(len(items))
    return pa.ListArray.from_arrays(offsets, pa.array(items, item_type))


def _broadcast_codec(df: DataFrame, ranks_file: str | Path) -> Broadcast:
    return share(df.sparkSession, Codec.from_file(ranks_file))
