"""Sliding-window SimHash fingerprints and multi-index keys, using only Spark SQL functions.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

FINGERPRINT_BITS = 64


class _BitSlicedCounter:
    """Counts set bits across columns at all 64 bit positions in parallel.

    `digits[k]` names the column holding bit `k` of all 64 counts. Columns are summed with
    carry-save adders, a few bitwise operations each, which Spark compiles into a single loop.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.digits: list[str] = []
        self._names = (f"tally_{index}" for index in count())

    def add(self, values: Sequence[Column]) -> None:
        """Add the set bits of these columns to the running counts."""
        digits, carries = [], self._named(values)
        while carries or len(digits) < len(self.digits):
            terms, carries = carries + self.digits[len(digits) :][:1], []
            while len(terms) > 1:
                n_added = len(terms) // 3 * 3 or 2
                results = [
                    _carry_save_add(*map(col, operands))
                    for operands in batched(terms[:n_added], 3)
                ]
                result_names = self._named(
                    [column for result in results for column in result]
                )
                terms, carries = (
                    result_names[::2] + terms[n_added:],
                    carries + result_names[1::2],
                )
            digits += terms
        self.digits = digits

    def at_least(self, threshold: int) -> Column:
        """Return a bitmask of the positions whose count is at least `threshold`."""
        mask = lit(-1).cast("long")
        for bit, digit in enumerate(map(col, self.digits)):
            mask = (
                mask.bitwiseAND(digit)
                if threshold >> bit & 1
                else mask.bitwiseOR(digit)
            )
        return mask

    def _named(self, values: Sequence[Column]) -> list[str]:
        columns = {next(self._names): value for value in values}
        self.rows = self.rows.withColumns(columns)
        return list(columns)


def compute_window_fingerprints(
    rows: DataFrame, window_sizes: Sequence[int], stride: int = 1
) -> DataFrame:
    """Explode the `words` array into one row per window `start`, spaced `stride` words apart.

    For each size in `window_sizes`, which must be ascending, `fingerprint_<size>` is the bitwise
    majority of that many word hashes beginning at `start`. The smallest window always fits within
    the array; larger windows that run past the end are padded with zero hashes.
    """
    other_columns = rows.drop("words").columns
    last_start = F.size("hashes") - window_sizes[0]
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))
    hashed = rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    counter = _BitSlicedCounter(
        hashed.select(*other_columns, "hashes", explode(starts).alias("start"))
    )
    output_columns = [*other_columns, "start"]
    for prev_size, size in zip([0, *window_sizes], window_sizes):
        hashes = (
            get("hashes", col("start") + offset) for offset in range(prev_size, size)
        )
        counter.add([coalesce(word_hash, lit(0)) for word_hash in hashes])
        fingerprint = counter.at_least(size // 2 + 1).alias(f"fingerprint_{size}")
        counter.rows = counter.rows.select(
            *output_columns, "hashes", *counter.digits, fingerprint
        )
        output_columns.append(f"fingerprint_{size}")
    return counter.rows.select(*output_columns)


def build_block_keys(
    fingerprint: Column, tag: int, radius: int, n_blocks: int
) -> list[Column]:
    """Build join keys that match fingerprints with the same `tag` within Hamming distance `radius`.

    The bits are split into `n_blocks` blocks, of which at most `radius` can differ. There is one
    key per combination of `n_blocks - radius` blocks, so such fingerprints share at least one key.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "there must be more blocks than the radius, and at most one per bit"
        )
    keys = []
    for key_blocks in combinations(range(n_blocks), n_blocks - radius):
        mask = sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * n_blocks // FINGERPRINT_BITS in key_blocks
        )
        signed_mask = lit(
            int.from_bytes(mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)
        ).cast("long")
        table_salt = xxhash64(lit(tag), signed_mask)
        keys.append(
            xxhash64(fingerprint.bitwiseAND(signed_mask).bitwiseXOR(table_salt))
        )
    return keys


def _carry_save_add(*terms: Column) -> tuple[Column, Column]:
    """Return the sum bits and carry bits of two or three columns."""
    first, second, *rest = terms
    carry = first.bitwiseAND(second)
    if rest:
        carry = carry.bitwiseOR(first.bitwiseOR(second).bitwiseAND(rest[0]))
    return reduce(lambda left, right: left.bitwiseXOR(right), terms), carry
