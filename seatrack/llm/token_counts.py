"""Token counting for full texts, using a SentencePiece model or a ``tokenizers`` file."""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatrack.llm.batches import (
    BATCH_BYTES,
    map_texts,
    share,
    decode_texts,
    iter_word_batches,
)

_WORD_BOUNDARY_MARKER = "▁"
# Maximum strings per tokenizer call, since a call holds all their encodings in memory.
_CALL_SIZE = 10_000
# Approximate chunk size, in characters, for encoding long spans without spaces.
_PART_CHARS = 4096


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    keep: Sequence[str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns of each row with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its ``text``.

    ``tokenizer_file`` is a ``.model`` or ``.json`` file and only needs to exist on the driver. No truncation,
    padding or extra tokens are applied, and special tokens in a text get the tokenizer library's default
    handling. A null or empty text has no tokens; duplicate rows are counted separately.

    Texts are encoded in batches of about ``batch_bytes``, and tasks return only the counts. Texts are
    split at spaces that no token can cross, so a long text can be spread over many batches and each
    batch encodes a distinct word only once. For SentencePiece models with identity normalisation and
    byte fallback, long spans without spaces are also chunked, between two characters that are not
    adjacent in any token. If neither split is safe, the text or span is encoded whole.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    path = Path(tokenizer_file)
    counter_classes = {".model": _SentencePieceCounter, ".json": _TokenizersCounter}
    if path.suffix not in counter_classes:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    counter = share(documents.sparkSession, counter_classes[path.suffix](path))

    def count_batch(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            _count_batch_tokens(counter.value, texts, batch_bytes),
        ]

    return map_texts(
        documents,
        count_batch,
        "n_bytes BIGINT, n_tokens BIGINT",
        keep,
        batch_bytes=batch_bytes,
    )


class _SentencePieceCounter:
    def __init__(self, path: Path):
        self._model = SentencePieceProcessor(model_file=str(path))
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        adds_dummy_prefix = self._model.normalize("a") == f"{_WORD_BOUNDARY_MARKER}a"
        self.works_by_word = adds_dummy_prefix and not any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        # Probe for normalisation with spaces, a capital, a ligature, a combining accent and a control character.
        probe = " A  \ufb01e\u0301\x01 "
        preserves_characters = self._model.normalize(probe) == f" {probe}".replace(
            " ", _WORD_BOUNDARY_MARKER
        )
        self._works_by_part = preserves_characters and self._model.is_byte(
            self._model.piece_to_id("<0x00>")
        )
        self._joined_pairs = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def lengths(self, texts: list[str]) -> list[int]:
        encoded = self._model.encode(
            [text if len(text) <= _PART_CHARS else "" for text in texts], num_threads=1
        )
        return [
            len(ids) if len(text) <= _PART_CHARS else self._long_length(text)
            for text, ids in zip(texts, encoded)
        ]

    def continued(self, words: list[str]) -> list[str]:
        """Strip the leading space from non-initial words, since the model adds it back as a dummy prefix."""
        return [word[1:] for word in words]

    def _long_length(self, text: str) -> int:
        """Count tokens in chunks. A one-character overlap absorbs the dummy prefix, and its tokens are subtracted."""
        total, start, end = 0, 0, _PART_CHARS
        while self._works_by_part and end < len(text):
            if (
                text[end - 1 : end + 1].replace(" ", _WORD_BOUNDARY_MARKER)
                in self._joined_pairs
            ):
                end += 1
            else:
                total += len(self._model.encode(text[start:end])) - len(
                    self._model.encode(text[end - 1])
                )
                start, end = end - 1, end + _PART_CHARS
        return total + len(self._model.encode(text[start:]))


class _TokenizersCounter:
    def __init__(self, path: Path):
        self._model = Tokenizer.from_file(str(path))
        self._model.no_truncation()
        self._model.no_padding()
        probe_words = ["It's", " 12", " words,", " or", " (fewer)."]
        pre_tokenizer = self._model.pre_tokenizer
        self.works_by_word = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("one two three")) >= 3
            and sum(self.lengths(probe_words))
            == sum(self.lengths(["".join(probe_words)]))
            and not any(
                " " in token.content or token.rstrip
                for token in self._model.get_added_tokens_decoder().values()
            )
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def continued(self, words: list[str]) -> list[str]:
        return words


def _count_batch_tokens(
    counter: _SentencePieceCounter | _TokenizersCounter,
    texts: pa.Array,
    batch_bytes: int,
) -> np.ndarray:
    def get_token_counts(parts: list[str]) -> np.ndarray:
        batches = (
            counter.lengths(parts[start : start + _CALL_SIZE])
            for start in range(0, len(parts), _CALL_SIZE)
        )
        return np.array([length for batch in batches for length in batch], np.int64)

    if not counter.works_by_word:
        return get_token_counts(decode_texts(texts))
    totals = np.zeros(len(texts), np.int64)
    last_text_index = -1
    for words in iter_word_batches(texts, 2 * batch_bytes):
        tokens_per_word = get_token_counts(
            counter.continued(decode_texts(words.distinct))
        )[words.index]
        text_starts = np.flatnonzero(np.diff(words.text, prepend=last_text_index))
        tokens_per_word[text_starts] = get_token_counts(
            decode_texts(words.distinct.take(words.index[text_starts]))
        )
        np.add.at(totals, words.text, tokens_per_word)
        last_text_index = words.text[-1]
    return totals
