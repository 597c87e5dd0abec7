"""Binary vector codes and multi-index hashing for exact Hamming radius search (Norouzi et al., 2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_ROTATION_STEPS = 15
_CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as sign bits after a rotation.

    Each bit differs between two codes with a probability of about angle / pi. ``slack`` is the number of
    standard deviations by which a neighbour's Hamming distance may exceed the expected distance.
    """

    rotation: np.ndarray
    slack: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_bits: int, k: int, recall: float, seed: int
    ) -> "BinaryCoder":
        """Learn the rotation by iterative quantisation and calibrate the slack to reach ``recall`` on the sample."""
        unit_vectors = normalise_rows(sample)[0]
        rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal((sample.shape[1], n_bits))
        )
        for _ in range(_ROTATION_STEPS):
            # Regularise with the previous rotation to preserve directions that the sample does not span.
            rotation = _nearest_rotation(
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + 1e-3 * rotation
            )
        bits = unit_vectors @ rotation > 0
        cosines = np.clip(unit_vectors[:_CALIBRATION_QUERIES] @ unit_vectors.T, -1, 1)
        neighbours = np.argsort(-cosines, axis=1)[:, : k + 1]
        mean, std = _hamming_moments(
            np.take_along_axis(cosines, neighbours, axis=1), n_bits
        )
        z_scores = (
            (bits[neighbours] != bits[: len(neighbours), None]).sum(axis=2) - mean
        ) / std
        return cls(
            rotation,
            max(NormalDist().inv_cdf(recall), float(np.quantile(z_scores, recall))),
        )

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.packbits(unit_vectors @ self.rotation > 0, axis=1)

    def radius(self, cosine: float) -> int:
        """Return the Hamming radius covering most vectors with at least this cosine similarity to a query."""
        mean, std = _hamming_moments(
            min(max(cosine, -1.0), 1.0), self.rotation.shape[1]
        )
        return math.ceil(mean + self.slack * std)


class MultiIndex:
    """An index with one lookup table per code byte, mapping each substring value to a bitmap of matching rows.

    The code length must be a multiple of 64 bits. By the pigeonhole principle, a code that differs from a query
    in fewer than ``m * (r + 1)`` bits differs in at most ``r`` bits of one of its ``m`` substrings.
    """

    def __init__(self, codes: np.ndarray):
        self._n_rows, self._n_substrings = codes.shape
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        rows = np.arange(self._n_rows)
        tables = np.zeros(
            (self._n_substrings, 256, -(-self._n_rows // 64) * 8), np.uint8
        )
        for table, values in zip(tables, codes.T):
            np.bitwise_or.at(
                table, (values, rows // 8), (1 << rows % 8).astype(np.uint8)
            )
        self._within = [tables.view(np.uint64)]

    def probe(
        self, query_code: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Expand the search incrementally, yielding new rows, their Hamming distances and the fully searched radius."""
        seen = np.uint64(0)
        substrings = np.arange(self._n_substrings)
        for substring_radius in range(9):
            matches = np.bitwise_or.reduce(
                self._tables(substring_radius)[substrings, query_code]
            )
            rows = np.flatnonzero(
                np.unpackbits((matches & ~seen).view(np.uint8), bitorder="little").view(
                    bool
                )
            )
            distances = np.zeros(len(rows), np.uint16)
            for words, query_word in zip(self._words, query_code.view(np.uint64)):
                distances += np.bitwise_count(words[rows] ^ query_word)
            seen = matches
            yield rows, distances, self._n_substrings * (substring_radius + 1) - 1

    def _tables(self, radius: int) -> np.ndarray:
        """Return tables mapping each value to the rows within ``radius`` bits of it, cached across queries."""
        while len(self._within) <= radius:
            previous = self._within[-1]
            expanded = previous.copy()
            for bit in range(8):
                expanded |= previous[:, np.arange(256) ^ (1 << bit)]
            self._within.append(expanded)
        return self._within[radius]


def normalise_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of nonzero rows, scaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms)[:, 0]


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _hamming_moments(cosine, n_bits: int) -> tuple:
    flip_prob = np.arccos(cosine) / np.pi
    return n_bits * flip_prob, np.sqrt(n_bits * flip_prob * (1 - flip_prob) + 1)
