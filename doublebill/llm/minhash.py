"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit minwise hashing", 2010)."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doublebill.llm.arrays import (
    extend_hashes,
    hash_words,
    splitmix64,
    split_words,
    mark_run_starts,
)

# Shingles hashed by all hash functions in one step, sized so the products fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512
# A pair is still verified if its estimate is up to this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct sequences of ``shingle_words`` words, with A-Z
    lowercased. A shorter text is one shingle; a text without words has none. Two texts are near
    duplicates if their Jaccard similarity is at least ``percent`` percent.

    With the defaults, the false negative rate (no shared band, or an underestimate) is about five
    in a million at exactly 80% similarity, and below one in a hundred million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes % 64:
            raise ValueError("bits must be 1, 2, 4 or 8, and hashes a multiple of 64")
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        if not 0 < self.band_rows <= self.hashes:
            raise ValueError("band_rows must be from 1 to the number of hashes")

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's shingle set size, packed signature and LSH band keys.

        Band keys use the full MinHash values. The signature stores their low bits as bit planes.
        """
        seeds = splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        sizes = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        for row, shingles in enumerate(self.hashed_sets(texts)):
            sizes[row], shingles32, row_mins = (
                len(shingles),
                shingles.astype(np.uint32),
                min_hashes[row],
            )
            for start in range(0, len(shingles32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row_mins,
                    (multipliers * shingles32[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row_mins,
                )

        # A product's low bits ignore the shingle hash's high bits, so mix before extracting them.
        mixed = splitmix64(min_hashes + seeds)
        bit_planes = [
            np.packbits(mixed & (1 << bit) > 0, axis=1) for bit in range(self.bits)
        ]
        band_hashes = mixed[:, : self.hashes - self.hashes % self.band_rows]
        band_keys = band_hashes.reshape(len(texts), -1, self.band_rows).sum(axis=2)
        return sizes, np.hstack(bit_planes).view(np.int64), band_keys.view(np.int64)

    def hashed_sets(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words, offsets = split_words(pc.ascii_lower(texts))
        ngram_hashes = [hash_words(words)]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(
                extend_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
            )
        for start, stop in pairwise(offsets.tolist()):
            shingle_size = max(1, min(self.shingle_words, stop - start))
            shingles = np.sort(
                ngram_hashes[shingle_size - 1][start : stop - shingle_size + 1]
            )
            yield shingles[mark_run_starts(shingles)]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity of signatures, correcting for chance collisions."""
        words_per_plane = self.hashes // 64
        left, right = (
            np.ascontiguousarray(side.T).view(np.uint64) for side in (left, right)
        )
        n_mismatches = np.zeros((left.shape[1], right.shape[1]), np.float32)
        for word_idx in range(words_per_plane):
            mismatch_bits = left[word_idx, :, None] ^ right[word_idx]
            for plane_word_idx in range(
                word_idx + words_per_plane, len(left), words_per_plane
            ):
                mismatch_bits |= left[plane_word_idx, :, None] ^ right[plane_word_idx]
            n_mismatches += np.bitwise_count(mismatch_bits)
        return 1 - n_mismatches / (self.hashes * (1 - 2.0**-self.bits))

    def plausible(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of candidate pairs, by estimate and set size."""
        threshold = self.percent / 100
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - threshold) * p_no_collision
        std_error = (
            math.sqrt(p_mismatch * (1 - p_mismatch) / self.hashes) / p_no_collision
        )
        estimates = self.estimate(signatures[left], signatures[right])
        left_sizes = sizes[left, None]
        right_sizes = sizes[right]
        sizes_compatible = (100 * left_sizes >= self.percent * right_sizes) & (
            100 * right_sizes >= self.percent * left_sizes
        )
        return sizes_compatible & (
            estimates >= threshold - _STANDARD_ERRORS * std_error
        )


class ExactShingleSets:
    """Full shingle sets of a small group of texts, compared exactly by words rather than hashes."""

    def __init__(self, texts: Iterable[bytes], method: MinHash):
        self._percent = method.percent
        get_shingle_id = defaultdict(count().__next__).__getitem__
        shingle_sets = [
            np.fromiter(
                map(get_shingle_id, _build_shingle_set(text, method.shingle_words)),
                np.int64,
            )
            for text in texts
        ]
        self._sizes = [len(shingle_ids) for shingle_ids in shingle_sets]
        # Only shingles shared by several texts can be in an intersection, so only they get a bit.
        is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
        bit_positions = np.cumsum(is_shared) - 1
        n_bits = np.count_nonzero(is_shared)
        self._bitsets = []
        for shingle_ids in shingle_sets:
            present = np.zeros(n_bits, bool)
            present[bit_positions[shingle_ids[is_shared[shingle_ids]]]] = True
            self._bitsets.append(int.from_bytes(np.packbits(present).tobytes()))

    def linked(self, first: int, second: int) -> bool:
        """Return whether the texts at these two indices meet the Jaccard similarity threshold."""
        n_common = (self._bitsets[first] & self._bitsets[second]).bit_count()
        return 100 * n_common >= self._percent * (
            self._sizes[first] + self._sizes[second] - n_common
        )


def _build_shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )
