"""Detection of token n-grams repeated across pages, using a suffix array over all their tokens.

See Manber and Myers, "Suffix Arrays: A New Method for On-Line String Searches" (1993).
"""

import numpy as np
import pandas as pd

from tillhouse.llm.numeric import bounds_to_segment_ids


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens, then by position, using prefix doubling.

    `tokens` must be integers in [0, len(tokens)). Returns the sorted suffix positions and their
    ranks. Suffixes share a rank if their first `depth` tokens are equal.
    """
    n_tokens = len(tokens)
    ranks, prefix_length = tokens.astype(np.int64), 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks * (n_tokens + 1)
        rank_pairs[:-step] += ranks[step:] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length = prefix_length + step
    ranks, suffixes = np.divmod(
        np.sort(ranks * n_tokens + np.arange(n_tokens)), max(n_tokens, 1)
    )
    return suffixes, ranks


def find_shared_runs(
    tokens: np.ndarray, bounds: np.ndarray, ngram_size: int, min_pages: int
) -> np.ndarray:
    """Return the first start offset of each distinct n-gram found in at least `min_pages` pages.

    Page `i` is `tokens[bounds[i]:bounds[i + 1]]`. A longer shared substring is reported as its
    n-grams of `ngram_size` tokens. N-grams never cross page boundaries.
    """
    n_pages = len(bounds) - 1
    codes, vocabulary = pd.factorize(tokens)
    with_sentinels = np.insert(codes, bounds[1:], len(vocabulary) + np.arange(n_pages))
    suffixes, ranks = build_suffix_array(with_sentinels, ngram_size)
    page_ids = bounds_to_segment_ids(bounds + np.arange(n_pages + 1))[suffixes]

    is_new_ngram = np.diff(ranks, prepend=-1) != 0
    first_indices = np.flatnonzero(is_new_ngram)
    is_new_page = is_new_ngram | (np.diff(page_ids, prepend=-1) != 0)
    first_indices = first_indices[
        np.add.reduceat(is_new_page, first_indices, dtype=np.int64) >= min_pages
    ]
    starts = suffixes[first_indices] - page_ids[first_indices]
    return starts[starts + ngram_size <= bounds[1:][page_ids[first_indices]]]
