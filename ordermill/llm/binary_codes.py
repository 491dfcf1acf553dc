"""Learned binary codes for vectors, and a multi-index for Hamming radius search.

The codes come from iterative quantization (Gong and Lazebnik, 2011), and the index is the
multi-index hashing of Norouzi, Punjani and Fleet (2012).
"""

import math
from dataclasses import dataclass

import numpy as np

from ordermill.llm.batches import sizes_to_offsets

ROTATION_STEPS = 30
SUBSTRING_BITS = (8, 20)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, rescaling first so squares don't overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hamming_distance(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ query_code).sum(axis=-1, dtype=np.int64)


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as the sign bits of their projection on `rotation`, relative to `centre`."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, num_bits: int) -> "Coder":
        """Fit a rotation of the principal components that minimizes quantization error."""
        if num_bits < 1 or num_bits % 64:
            raise ValueError("A code must have a multiple of 64 bits.")
        centre = l2_normalize(sample).mean(axis=0)
        centred = l2_normalize(sample) - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ principal_axes
        target = np.random.default_rng(0).normal(size=(projected.shape[1], num_bits))
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        return cls(centre, principal_axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        signs = (l2_normalize(vectors) - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64)


class MultiIndex:
    """An index with one hash table per code substring, each with about one bucket per code."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self.bits = 64 * codes.shape[1]
        target_width = int(np.clip(round(math.log2(len(codes))), *SUBSTRING_BITS))
        substrings = np.array_split(
            np.arange(self.bits), math.ceil(self.bits / target_width)
        )
        self.tables = len(substrings)
        width = len(substrings[0])
        self._place_values = np.zeros((self.bits, self.tables), np.float32)
        for table, bit_indices in enumerate(substrings):
            self._place_values[bit_indices, table] = 1 << np.arange(len(bit_indices))
        self._table_starts = np.arange(self.tables) << width

        buckets = self._cells(codes).ravel()
        self._members = np.argsort(buckets) // self.tables
        self._sizes = np.bincount(buckets, minlength=self.tables << width)
        self._starts = sizes_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(1 << width))
        self._masks = np.argsort(popcounts, kind="stable")
        self._flips = popcounts[self._masks].astype(np.int64)

    def _cells(self, codes: np.ndarray) -> np.ndarray:
        values = np.unpackbits(codes.view(np.uint8), axis=-1) @ self._place_values
        return values.astype(np.int64) + self._table_starts

    def _around(self, buckets: np.ndarray, radius: int) -> np.ndarray:
        masks = self._masks[: np.searchsorted(self._flips, radius, "right")]
        return (buckets[:, None] ^ masks).ravel()

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance `radius` of `query_code`.

        If radius = tables * q + a, then by the pigeonhole principle such a code is within q bits
        in one of the first a + 1 substrings, or within q - 1 bits in one of the others.
        """
        (sub_radius, remainder), buckets = divmod(radius, self.tables), self._cells(
            query_code
        )
        probes = np.concatenate(
            [
                self._around(buckets[: remainder + 1], sub_radius),
                self._around(buckets[remainder + 1 :], sub_radius - 1),
            ]
        )
        sizes = self._sizes[probes]
        offsets = sizes_to_offsets(sizes)
        positions = np.repeat(self._starts[probes] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[self._members[positions]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distance(self._codes.take(candidates, axis=0), query_code) <= radius
        ]
