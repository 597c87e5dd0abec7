"""Utilities for applying Arrow functions to a text column in batches limited by byte size rather than row count."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = 0x20
_NUM_CODE_POINTS = 0x110000


class WordBatch(NamedTuple):
    """Dictionary-encoded words: each has the position of its source ``text`` and an ``index`` into ``distinct``."""

    text: np.ndarray
    index: np.ndarray
    distinct: pa.Array


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    result_schema: str,
    keep: Sequence[str],
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of texts and return the ``keep`` columns followed by its result columns.

    ``batch_fn`` receives a binary array of UTF-8 texts, with nulls replaced by empty values. A result column
    replaces a ``keep`` column of the same name. No shuffle is needed.
    """
    result_struct = StructType.fromDDL(result_schema)
    passthrough_columns = [
        name for name in keep if name.lower() not in result_struct.names
    ]
    texts = df.select(
        *passthrough_columns, df[column].cast("string").cast("binary").alias("_utf8")
    )
    schema = StructType(texts.schema.fields[:-1] + result_struct.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "_utf8", batch_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch["_utf8"].fill_null(b""))],
                names=schema.names,
            )

    return map_batches(texts, process_batches, schema)


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows while limiting off-heap memory use.

    Spark sends 64 MB batches by default, and both the JVM and Python hold copies. This lowers the session's limit
    to ``BATCH_BYTES`` unless one is already set. The worker releases unused Arrow memory after each task.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from partition_fn(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model and its code once to each Python worker, which caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized slices with roughly ``limit`` bytes of ``column`` each."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1,
                dtype=np.int64,
            )
            target_offsets = np.linspace(
                0, cumulative_bytes[-1], max(round(cumulative_bytes[-1] / limit), 1) + 1
            )
            split_points = np.unique(
                np.searchsorted(cumulative_bytes, target_offsets, side="right")
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(split_points, split_points[1:])
            )


def get_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``get_flat_bytes`` with A-Z lowercased. Arrow's own kernel corrupts arrays whose first offset is not 0."""
    data, offsets = get_flat_bytes(texts)
    return np.frombuffer(data.tobytes().lower(), np.uint8), offsets


def to_binary_array(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``values`` between consecutive ``boundaries``."""
    offsets = boundaries.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, *map(pa.py_buffer, (offsets, values))],
    )


def decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def iter_word_batches(
    texts: pa.Array, limit: int = 2 * BATCH_BYTES
) -> Iterator[WordBatch]:
    """Split texts into words, keeping leading spaces, and yield them in order in batches of about ``limit`` bytes.

    Texts are split only before a single space between two visible characters. Tokenizers that work
    word by word never merge across such a boundary, so each distinct word only needs processing once.
    """
    data, offsets = get_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    for start in range(1, len(data) - 1, limit):
        space_positions = start + np.flatnonzero(
            data[:-1][start : start + limit] == _SPACE
        )
        is_between_visible = (
            (data[space_positions - 1] > _SPACE)
            & (data[space_positions + 1] > _SPACE)
            & ~is_boundary[space_positions + 1]
        )
        # These are the UTF-8 lead bytes of other Unicode spaces and of the SentencePiece whitespace marker.
        lead_byte = data[space_positions - 3]
        may_follow_space = (data[space_positions - 2] == 0xC2) | (
            (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
        )
        is_boundary[space_positions[is_between_visible & ~may_follow_space]] = True
    boundaries = np.flatnonzero(is_boundary)
    split_points = np.unique(
        np.append(
            np.searchsorted(boundaries, np.arange(0, len(data), limit)),
            len(boundaries) - 1,
        )
    )
    for first, last in zip(split_points, split_points[1:]):
        words = to_binary_array(data, boundaries[first : last + 1]).dictionary_encode()
        words_per_text = np.diff(np.searchsorted(boundaries[first:last], offsets))
        yield WordBatch(
            np.repeat(np.arange(len(texts)), words_per_text),
            words.indices.to_numpy(),
            words.dictionary,
        )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, joined and surrounded by spaces, and the positions of those separators."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, np.cumsum([0, *map(len, texts)]) + np.arange(len(texts) + 1)


def build_case_folding_table(char_class: str) -> np.ndarray:
    """Build a lookup table mapping code points that match the regex ``char_class`` to lowercase and all others to 0."""
    table = np.zeros(_NUM_CODE_POINTS, np.uint32)
    all_characters = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"{char_class}+", all_characters):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
