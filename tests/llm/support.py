"""Test helpers for synthetic text and brute-force connected components."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """node group count score row lot key doc item words start host rule verdict stem digest
    kept component_id offset length label shard _salt""".split()


def make_random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words. In practice, texts from different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    return " ".join(
        f"x{n}y{mark}" if n in positions else word for n, word in enumerate(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
