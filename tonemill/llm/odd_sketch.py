"""MinHash samples, LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap per sample. XORing two documents' bitmaps cancels their
shared samples, so the remaining bits reflect only the samples that differ. Similar documents
differ in few samples, so a 64-byte sketch is nearly as accurate as the full signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tonemill.llm.batches import RaggedArray, sizes_to_bounds, combine_hashes, mix64


@dataclass(frozen=True)
class SketchConfig:
    """Parameters for MinHash signatures and odd sketches.

    With 40 bands of 6 samples, the false negative probability is 5e-6 at similarity 0.8 and 6e-9
    at 0.85. ``deviations`` is the number of standard errors an estimate may fall below a threshold
    before the pair is rejected without comparing the full sets.
    """

    bands: int = 40
    band_samples: int = 6
    sketch_words: int = 8
    deviations: float = 5.5

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def bits(self) -> int:
        return 64 * self.sketch_words

    def summarise(self, sets: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Compute the band keys and odd sketch of each set. Both are empty for an empty set."""
        nonempty = sets.sizes > 0
        samples = self._sample(sets.values, sets.bounds[:-1][nonempty])
        band_keys = mix64(
            samples.reshape(len(samples), self.bands, self.band_samples).sum(axis=2)
        )
        parities = np.zeros((len(samples), self.bits), np.uint8)
        rows = np.arange(len(samples))
        for bit in (samples % self.bits).T:
            parities[rows, bit] ^= 1
        sketches = np.packbits(parities.ravel()).view(np.uint64)
        return (
            RaggedArray(band_keys.ravel(), sizes_to_bounds(nonempty * self.bands)),
            RaggedArray(sketches, sizes_to_bounds(nonempty * self.sketch_words)),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity of sketches, or 0 if they appear unrelated."""
        hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
        n_unshared = (
            -self.bits
            / 2
            * np.log(np.maximum(1 - 2 * hamming_distance / self.bits, 1e-99))
        )
        return np.maximum(1 - n_unshared / (2 * self.samples), 0)

    def standard_error(self, similarity: float) -> float:
        """Return the estimate's standard error due to MinHash sampling and bit collisions."""
        n_unshared = 2 * self.samples * (1 - similarity)
        parity_variance = (
            self.bits / 4 * math.expm1(4 * n_unshared / self.bits) - n_unshared
        )
        sampling_variance = similarity * (1 - similarity) / self.samples
        return math.sqrt(sampling_variance + parity_variance / (2 * self.samples) ** 2)

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, similarity: float
    ) -> np.ndarray:
        lower_bound = similarity - self.deviations * self.standard_error(similarity)
        return self.estimate(left, right) >= lower_bound

    def _sample(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return MinHash samples with one row per set and one column per permutation.

        Each sample hashes the permutation's seed with the set's minimum permuted shingle.
        """
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        offsets = (seeds >> 32).astype(np.uint32)
        shingles_u32 = shingles.astype(np.uint32)
        permuted = np.empty_like(shingles_u32)
        min_hashes = np.empty((self.samples, len(starts)), np.uint32)
        for multiplier, offset, row in zip(multipliers, offsets, min_hashes):
            np.multiply(shingles_u32, multiplier, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=row)
        return np.ascontiguousarray(combine_hashes(seeds, min_hashes.T))
