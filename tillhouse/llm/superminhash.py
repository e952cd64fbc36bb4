"""Sets of word shingles and their SuperMinHash signatures.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.numeric import (
    lengths_to_bounds,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    hash_windows,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.search.arrays import pieces

_ELEMENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """Set `i` is stored as sorted, distinct 64-bit hashes in `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Shingle ASCII-lowercased texts. A text with 1 to `shingle_size` words has one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        padded_bounds = lengths_to_bounds(n_words.clip(shingle_size))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], n_words)] = words.hashes()
        n_shingles = (n_words - shingle_size + 1).clip(1) * (n_words > 0)
        shingles = cls(
            hash_windows(padded, shingle_size)[
                concat_ranges(padded_bounds[:-1], n_shingles)
            ],
            lengths_to_bounds(n_shingles),
        )
        for i in range(len(texts)):
            shingles[i].sort()
        is_new = np.ones(len(shingles.hashes), bool)
        is_new[1:] = shingles.hashes[1:] != shingles.hashes[:-1]
        is_new[shingles.bounds[:-1][n_shingles > 0]] = True
        return cls(shingles.hashes[is_new], lengths_to_bounds(is_new)[shingles.bounds])

    def __getitem__(self, one: int) -> np.ndarray:
        return self.hashes[self.bounds[one] : self.bounds[one + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)


def compute_signatures(sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Return one signature per set. The fraction of matching slots estimates Jaccard similarity.

    Each element generates its own permutation of the `n_slots` slots and gives the slot of rank
    `j` a candidate value in [j, j + 1), stored in units of 2**-32. Each slot keeps its minimum.
    A set's elements stop early once its signature has no value of rank `j` or higher, so a large
    set costs about one step per element.
    """
    signatures = np.full((len(sets.sizes), n_slots), n_slots << 32, np.int64)
    all_set_ids = bounds_to_segment_ids(sets.bounds)
    identity = np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1))
    for batch in pieces(len(all_set_ids), _ELEMENTS_PER_BATCH):
        elements = sets.hashes[batch]
        set_ids = all_set_ids[batch]
        permutations = np.tile(identity, len(elements))
        starts = np.arange(len(elements)) * n_slots
        active_sets = np.zeros(len(signatures), bool)
        active_sets[set_ids] = True
        for rank in range(n_slots):
            random_bits = mix64(elements, rank)
            swap_indices = (
                starts
                + rank
                + ((random_bits >> 32) * (n_slots - rank) >> 32).view(np.int64)
            )
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[starts + rank]
            candidates = rank << 32 | (random_bits & 0xFFFFFFFF).view(np.int64)
            np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, candidates)

            active_sets[active_sets] = signatures[active_sets].max(axis=1) >> 32 > rank
            is_active = active_sets[set_ids]
            if not is_active.any():
                break
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            starts = starts[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band with its index to an int64 key."""
    keys = np.tile(mix64(np.arange(n_bands, dtype=np.uint64)), (len(signatures), 1))
    for values in np.hsplit(signatures.view(np.uint64), signatures.shape[1] // n_bands):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)
