"""Text shingling and SuperMinHash signatures (Ertl, 2017)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from seatrack.llm.batches import (
    get_lowercase_bytes,
    splitmix64_finalise,
    to_binary_array,
)

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_UNSET = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles of each UTF-8 text.

    Texts are split on ASCII whitespace, and A-Z is lower-cased. A text shorter than ``width`` words has one
    shingle, and a text without words has none.
    """
    parts = pc.ascii_split_whitespace(
        to_binary_array(*get_lowercase_bytes(texts)).view(pa.large_string())
    )
    words = parts.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    indices = words.indices.to_numpy()
    is_word = (vocabulary != b"")[indices]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[indices[is_word]]
    text_ids = pc.list_parent_indices(parts).to_numpy()[is_word]
    counts = np.bincount(text_ids, minlength=len(texts))

    # Zero-pad each text so that a short text still yields one full-width shingle.
    padded = np.zeros(len(hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(hashes)) + text_ids * width] = hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles *= np.uint64(_GOLDEN_GAMMA)
        shingles += padded[shift : shift + len(shingles)]

    sets = []
    for start, count in zip(
        (np.cumsum(counts + width) - counts - width).tolist(), counts.tolist()
    ):
        text_shingles = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.delete(
                text_shingles, np.flatnonzero(text_shingles[1:] == text_shingles[:-1])
            )
        )
    return sets


def compute_signatures(
    sets: Sequence[np.ndarray], size: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. A slot's collision probability equals the Jaccard similarity.

    Each element generates its own permutation of the slots, one Fisher-Yates step at a time, and draws a
    value between ``j`` and ``j + 1`` for the slot at rank ``j``; each slot keeps the minimum. Because an
    element ranks only one slot first, slots rarely take their minimum from the same element, which lowers
    the variance. A set stops early once all its slots are filled, since later ranks only give larger values.
    """
    minima = np.full((len(sets), size), _UNSET)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    for rank in range(size):
        draw = splitmix64_finalise(
            elements + np.uint64((seed * size + rank + 1) * _GOLDEN_GAMMA % 2**64)
        )
        swap_index = rank + (
            (draw >> _HALF_WORD_BITS) * np.uint64(size - rank) >> _HALF_WORD_BITS
        ).astype(np.intp)
        if rank == 0:
            slot = swap_index
        else:
            slot = permutations[row_offsets + swap_index]
            permutations[row_offsets + swap_index] = permutations[row_offsets + rank]
        np.minimum.at(
            minima.reshape(-1),
            set_ids * size + slot,
            (draw & _LOW_HALF_MASK) + (np.uint64(rank) << _HALF_WORD_BITS),
        )

        is_active = (minima.max(axis=1) == _UNSET)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank == 0:
            # Large sets finish after the first rank, so allocate permutations only for the remaining elements.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * size
            permutations[row_offsets + swap_index[is_active]] = 0
        else:
            row_offsets = row_offsets[is_active]
    return minima


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Each band uses a different seed."""
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64_finalise(splitmix64_finalise(keys) + values)
    return keys.view(np.int64)
