"""Binary codes learned by iterative quantisation (ITQ), and multi-index Hamming tables over them.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
_ITERATIONS = 25
_N_SAMPLE_PAIRS = 8192
_MAX_TABLES = 512
_MAX_KEY_BITS = 40
# Shuffling a code to a hash table costs about as much as this many code comparisons.
_COMPARISONS_PER_ENTRY = 200


@dataclass(frozen=True)
class Quantizer:
    """Encodes a unit vector as the sign bits of `(vector - centre) @ projection`."""

    centre: np.ndarray
    projection: np.ndarray

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed into a row of 64-bit words."""
        signs = (unit_vectors - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64)


@dataclass(frozen=True)
class HammingTables:
    """Multi-index hash tables, where table `t` buckets codes by the bits in `masks[t]`.

    Candidate pairs must be within Hamming distance `radius`.
    """

    masks: np.ndarray
    radius: int

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table_idx: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index pairs within the radius that first collide in table `table_idx`."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(left.shape[1]):
            distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
        left_idx, right_idx = np.nonzero(distances <= self.radius)
        for i, mask in enumerate(self.masks[: table_idx + 1]):
            if not len(left_idx):
                break
            collides = ~((left[left_idx] ^ right[right_idx]) & mask).any(axis=1)
            left_idx, right_idx = (
                idx[collides == (i == table_idx)] for idx in (left_idx, right_idx)
            )
        return left_idx, right_idx


def fit_quantizer(unit_vectors: np.ndarray) -> Quantizer:
    """Fit rotations of the principal axes that minimise the vectors' binary quantisation error.

    This balances every bit and spreads the variance evenly across bits. Each rotation yields one
    bit per axis, so several randomly initialised rotations are concatenated to fill the code.
    """
    rng = np.random.default_rng(0)
    centre = unit_vectors.mean(axis=0)
    centred = unit_vectors - centre
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
    projected, rotations = centred @ axes, []
    for _ in range(-(-CODE_BITS // axes.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(_ITERATIONS):
            signs = np.where(projected @ rotation > 0, 1.0, -1.0)
            # Regularise towards the previous rotation to stabilise zero-variance directions.
            u, _, vt = np.linalg.svd(projected.T @ signs + 1e-6 * rotation)
            rotation = u @ vt
        rotations.append(axes @ rotation)
    return Quantizer(centre, np.hstack(rotations)[:, :CODE_BITS])


def plan_tables(
    quantizer: Quantizer,
    unit_vectors: np.ndarray,
    n_vectors: int,
    cosine: float,
    recall: float,
) -> HammingTables:
    """Choose the cheapest tables for `n_vectors` that achieve `recall` at similarity `cosine`.

    Sample vectors are rotated towards one another by exactly that angle to estimate the Hamming
    distance distribution at the threshold. Longer keys mean smaller buckets but need more tables.
    """
    rng = np.random.default_rng(0)
    left, right = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _N_SAMPLE_PAIRS))
    ]
    orthogonal = rng.normal(right, 1e-3)
    orthogonal -= (orthogonal * left).sum(axis=1, keepdims=True) * left
    rotated = cosine * left + (1 - cosine**2) ** 0.5 * normalize_vectors(orthogonal)
    near_pmf, random_pmf = (
        _compute_hamming_distribution(quantizer, left, other)
        for other in (rotated, right)
    )
    radius = int(np.searchsorted(near_pmf.cumsum(), 1 - (1 - recall) / 4))

    distances = np.arange(CODE_BITS + 1)
    table_counts = np.arange(1, _MAX_TABLES + 1)
    collision_prob, plans = np.ones(CODE_BITS + 1), []
    for key_bits in range(_MAX_KEY_BITS + 1):
        recalls = (
            1 - (1 - collision_prob[: radius + 1]) ** table_counts[:, None]
        ) @ near_pmf[: radius + 1]
        for n_tables in table_counts[recalls >= recall][:1]:
            cost = n_tables * (
                _COMPARISONS_PER_ENTRY + n_vectors * (collision_prob @ random_pmf) / 2
            )
            plans.append((cost, key_bits, n_tables))
        collision_prob *= (1 - distances / (CODE_BITS - key_bits)).clip(0)
    return HammingTables(_generate_masks(*min(plans)[1:], rng), radius)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)


def _compute_hamming_distribution(
    quantizer: Quantizer, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the fraction of non-identical vector pairs at each Hamming distance."""
    distances = np.bitwise_count(quantizer.codes(left) ^ quantizer.codes(right)).sum(
        axis=1
    )
    is_distinct = (left != right).any(axis=1)
    distances = distances[is_distinct] if is_distinct.any() else distances
    return np.bincount(distances.astype(np.intp), minlength=CODE_BITS + 1) / len(
        distances
    )


def _generate_masks(
    key_bits: int, n_tables: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate disjoint bit masks, restarting from a random permutation when the bits run out."""
    masks = np.zeros((n_tables, CODE_BITS), bool)
    unused = np.arange(CODE_BITS)
    for mask in masks:
        if len(unused) < key_bits:
            unused = rng.permutation(CODE_BITS)
        mask[unused[:key_bits]], unused = True, unused[key_bits:]
    return np.packbits(masks, axis=1).view(np.uint64)
