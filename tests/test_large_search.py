"""Tests that searching a large index with many queries stays exact and avoids shuffling vectors."""

from dataclasses import replace

import numpy as np
import pytest
from tests.test_search import find_exact_neighbors
from tillhouse.search import kernel
from tillhouse.search.index import BLOCK_BYTES_CONF
from tillhouse.search.postings import iter_posting_candidates
from tillhouse.search.screening import prefilter_candidates

DIMENSION = 64
ENTRIES, QUESTIONS = np.split(
    np.random.default_rng(1).random((2300, DIMENSION), "f4"), [2000]
)


@pytest.fixture
def small_blocks(configure):
    configure(BLOCK_BYTES_CONF, 200 * 8 * DIMENSION)


def assert_nearest(block, k):
    actual = zip(*(values.tolist() for values in kernel.knn_search(block, k)))
    expected = find_exact_neighbors(block.queries, block.entries, k)
    assert list(actual) == [(query_id, *hit) for query_id, _, *hit in expected]


@pytest.mark.parametrize("scale", [1e-25, 1e-5, 1.0, 2.0**62, 2.0**200])
@pytest.mark.parametrize("offset", [0, 2**12, 2**20])
def test_prefilter_keeps_all_hits_despite_rounding_or_overflow(scale, offset):
    grid = (np.random.default_rng(3).integers(-3, 4, size=(1020, 4)) + offset) * scale
    queries, entries = grid[:20], grid[20:]
    with np.errstate(over="ignore"):
        entries_f32 = entries.astype(np.float32)

    def plan_candidates(batch, bounds):
        return prefilter_candidates(
            [(np.arange(len(batch)), np.arange(len(entries_f32)))],
            batch,
            entries_f32,
            bounds,
        )

    assert_nearest(kernel.SearchBlock(queries, entries, plan=plan_candidates), 4)


@pytest.mark.parametrize("k", [1, 4, 300])
def test_posting_search_finds_entry_once_with_many_or_no_shared_dimensions(k):
    rng = np.random.default_rng(4)
    counts = rng.poisson(1 / np.arange(1, 41), size=(2100, 40))
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True).clip(1)
    queries, entries = np.split(vectors, [100])

    def plan_candidates(batch, bounds):
        return iter_posting_candidates(batch, entries.astype(np.float32), bounds, k)

    assert_nearest(kernel.SearchBlock(queries, entries, plan=plan_candidates), k)
