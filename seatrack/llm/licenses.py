"""Detect license notices in documents using patience alignment against templates."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatrack.llm.batches import (
    to_code_points,
    build_case_folding_table,
    map_texts,
    share,
    to_binary_array,
    decode_texts,
)
from seatrack.llm.license_texts import TEMPLATES
from seatrack.llm.patience import align

_NOTICES_SCHEMA = "notices ARRAY<STRUCT<license: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_NOTICES_ARROW_TYPE = pa.list_(_NOTICE_ARROW_TYPE)


class _Match(NamedTuple):
    """A match of ``aligned`` out of ``length`` template words, from word index ``first`` to ``last`` inclusive."""

    license: str
    aligned: int
    length: int
    first: int
    last: int

    def rank(self) -> tuple:
        """Return a sort key that puts better matches first: more aligned words, fewer missing or inserted ones."""
        missing = self.length - self.aligned
        inserted = self.last + 1 - self.first - self.aligned
        return 2 * missing + inserted - self.aligned, self.license, self.first


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.85,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus all ``notices`` in each row's full ``text``, in order, without a shuffle.

    ``templates`` are (license name, template text) pairs. Each notice has the ``license`` name, its
    ``coverage`` (the fraction of template words aligned with the text, at least ``min_coverage``) and
    zero-based ``start`` and exclusive ``end`` offsets in code points. Words are case-insensitive runs of
    letters and digits, so line breaks, punctuation and comment markers are ignored. With inserted words,
    a notice may span up to 1.5 times the template's length.

    When notices overlap, the best match is kept, with ties broken by license name. Null or empty text
    has no notices. Duplicate rows are scanned independently.
    Empty input returns no rows, and other columns are ignored regardless of their names.
    """
    scanner = share(documents_df.sparkSession, _Scanner(templates, min_coverage))
    return map_texts(
        documents_df,
        lambda texts: [scanner.value.scan(texts)],
        _NOTICES_SCHEMA,
        keep,
        batch_bytes=2**21,
    )


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        if not 0 < min_coverage <= 1:
            raise ValueError("The coverage must be above 0 and at most 1")
        self._min_coverage = min_coverage
        self._fold = build_case_folding_table(r"[\p{L}\p{N}]")
        tokens, boundaries, text_offsets = self._runs([text for _, text in templates])
        encoded_words = tokens[::2].dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        template_word_ids = np.split(
            encoded_words.indices.to_numpy(),
            np.searchsorted(boundaries[::2], text_offsets[1:-1]),
        )
        self._templates = [
            (name, ids)
            for (name, _), ids in zip(templates, template_word_ids)
            if len(ids)
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        tokens, boundaries, text_offsets = self._runs(decode_texts(texts))
        word_ids = (
            pc.index_in(tokens, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()[::2]
        )
        first_word_idx = np.searchsorted(boundaries[::2], text_offsets)
        in_vocab_idx = np.flatnonzero(word_ids < len(self._vocabulary))
        keys = (np.searchsorted(first_word_idx, in_vocab_idx, side="right") - 1) * len(
            self._vocabulary
        ) + word_ids[in_vocab_idx]
        keys, counts = np.unique(keys, return_counts=True)
        text_indices, vocab_ids = np.divmod(keys, max(len(self._vocabulary), 1))

        matches_by_text: list[list[_Match]] = [[] for _ in range(len(texts))]
        for name, template in self._templates:
            # The number of words shared by the text and the template is an upper bound on the alignment length.
            template_counts = np.bincount(template, minlength=len(self._vocabulary) + 1)
            overlap = np.bincount(
                text_indices, np.minimum(counts, template_counts[vocab_ids]), len(texts)
            )
            min_aligned = math.ceil(self._min_coverage * len(template) - 1e-9)
            for i in np.flatnonzero(overlap >= min_aligned):
                matches_by_text[i] += _find_template_matches(
                    word_ids[first_word_idx[i] : first_word_idx[i + 1]],
                    name,
                    template,
                    template_counts,
                    min_aligned,
                )

        def to_notice(i: int, match: _Match) -> tuple:
            start = boundaries[2 * (first_word_idx[i] + match.first)]
            end = boundaries[2 * (first_word_idx[i] + match.last) + 1]
            return (
                match.license,
                match.aligned / match.length,
                start - text_offsets[i] - 1,
                end - text_offsets[i] - 1,
            )

        return pa.array(
            [
                [to_notice(i, match) for match in _select_best_matches(matches)]
                for i, matches in enumerate(matches_by_text)
            ],
            _NOTICES_ARROW_TYPE,
        )

    def _runs(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Tokenize into alternating case-folded words and separators. Return tokens, boundaries and text offsets."""
        code_points, text_offsets = to_code_points(texts)
        folded = self._fold[code_points]
        boundaries = np.flatnonzero(np.diff(folded > 0)) + 1
        return (
            to_binary_array(
                folded, boundaries if len(boundaries) else text_offsets[:1]
            ),
            boundaries,
            text_offsets,
        )


def _find_template_matches(
    word_ids: np.ndarray,
    name: str,
    template: np.ndarray,
    template_counts: np.ndarray,
    min_aligned: int,
) -> Iterator[_Match]:
    """Yield every match of a template, aligning only the windows that contain enough of its words."""
    window_size = len(template) * 3 // 2
    upper_bounds = _count_overlap_per_window(word_ids, template_counts, window_size)
    starts = np.flatnonzero(
        (upper_bounds >= min_aligned) & (template_counts[word_ids] > 0)
    )
    while len(starts):
        candidates = starts[: np.searchsorted(starts, starts[0] + len(template))]
        best = []
        for start in candidates[
            np.argsort(-upper_bounds[candidates], kind="stable")
        ].tolist():
            if upper_bounds[start] < len(best):
                break
            positions = [
                start + i
                for i, _ in align(
                    word_ids[start : start + window_size].tolist(), template.tolist()
                )
            ]
            if not best or (len(positions), positions[0] - positions[-1]) > (
                len(best),
                best[0] - best[-1],
            ):
                best = positions
        if len(best) >= min_aligned:
            yield _Match(name, len(best), len(template), best[0], best[-1])
        starts = starts[
            np.searchsorted(
                starts,
                best[-1] if len(best) >= min_aligned else candidates[-1],
                side="right",
            ) :
        ]


def _count_overlap_per_window(
    word_ids: np.ndarray, template_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Count template words in the sliding window starting at each position, capping each at its template count."""
    positions = np.flatnonzero(template_counts[word_ids])
    positions = positions[np.argsort(word_ids[positions], kind="stable")]
    # A word counts in every window that contains it, unless earlier occurrences in that window already reach the cap.
    lag_indices = np.arange(len(positions)) - template_counts[word_ids[positions]]
    lag_positions = positions[np.maximum(lag_indices, 0)]
    last_capped_window = np.where(
        (lag_indices >= 0) & (word_ids[lag_positions] == word_ids[positions]),
        lag_positions,
        -1,
    )
    increments = np.bincount(
        np.maximum(last_capped_window, positions - window_size) + 1,
        minlength=len(word_ids) + 1,
    )
    return np.cumsum(
        increments - np.bincount(positions + 1, minlength=len(word_ids) + 1)
    )[:-1]


def _select_best_matches(matches: list[_Match]) -> list[_Match]:
    covered_positions, selected = set(), []
    for match in sorted(matches, key=_Match.rank):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
