"""Tests for how often vectors, hits and texts are shuffled or materialized when the index isn't broadcast."""

import string
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_vector_index,
    get_physical_plan,
    make_requests_df,
    table,
    make_vectors_df,
)
from tests.test_search import find_exact_neighbors
from tillhouse.plans.indexes import replace_index
from tillhouse.search import blocks
from tillhouse.search.exact import (
    explode_hits,
    filter_valid_queries,
    with_nearest_neighbors,
)
from tillhouse.search.index import BLOCK_BYTES_CONF
from tillhouse.sources.scratch import create_scratch_dir, scratch_scope

DIMENSION = 64
VECTORS = np.random.default_rng(1).random((1000, DIMENSION), "f4")

# Synthetic data: four documents per query, padded with random punctuation that compresses poorly.
QUESTIONS = [f"a{n} b{n} c{n} d{n}" for n in range(250)]
PADDING = np.random.default_rng(2).choice(list(string.punctuation), (1000, 1500))
PADDED_TEXTS = [QUESTIONS[n // 4] + "".join(chars) for n, chars in enumerate(PADDING)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Return a directory of input tables in which each document is a hit for exactly one query."""
    data_dir = tmp_path_factory.mktemp("shop")
    rows = ((n, text, VECTORS[n // 4]) for n, text in enumerate(PADDED_TEXTS))
    entries_df = table(spark, rows, "doc_id long, text string, embedding array<float>")
    tables = {
        "query_requests": make_requests_df(spark, QUESTIONS),
        "question_vectors": make_vectors_df(spark, VECTORS[: len(QUESTIONS)]),
        "saved_index": entries_df,
        "index_texts": entries_df.drop("embedding"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def small_blocks(configure):
    configure(BLOCK_BYTES_CONF, 200 * 8 * DIMENSION)


@pytest.fixture
def stored_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the size in bytes of the scratch tables the test has created so far."""
    scratch_root = Path(urlparse(create_scratch_dir(spark)).path).parent
    existing_files = set(scratch_root.rglob("*.parquet"))
    return lambda: sum(
        file.stat().st_size
        for file in set(scratch_root.rglob("*.parquet")) - existing_files
    )


def test_block_search_emits_hits_once_per_query_regardless_of_block_count(
    spark, configure
):
    configure(BLOCK_BYTES_CONF, 2 * 8)
    index = make_vector_index(spark, [[n] for n in range(280)], 1)
    queries_df = filter_valid_queries(
        make_vectors_df(spark, [[30 * n + 1.5] for n in range(8)]), index
    )
    pairs = blocks.nearest_by_block(queries_df, index, 4).collect()
    expected = [(n, 30 * n + offset) for n in range(8) for offset in range(4)]
    assert sorted(pair[:2] for pair in pairs) == expected


def assert_finds_nearest(spark, index, queries):
    hits_df = explode_hits(
        with_nearest_neighbors(make_vectors_df(spark, queries), index)
    )
    assert_same_rows(hits_df, find_exact_neighbors(queries, VECTORS, 4))


def test_materialized_blocks_are_reused_until_cleanup(
    spark, small_blocks, stored_bytes
):
    index = make_vector_index(spark, VECTORS, DIMENSION)
    with scratch_scope():
        assert_finds_nearest(spark, index, VECTORS[:20])
        first_search_bytes = stored_bytes()
        assert_finds_nearest(spark, index, VECTORS[20:40])
        assert (
            stored_bytes() - first_search_bytes
            < VECTORS.nbytes / 2
            < first_search_bytes
        )
    assert_finds_nearest(spark, index, VECTORS[:20])


@pytest.mark.parametrize(("n_questions", "ranked_again"), [(20, True), (800, False)])
def test_hits_are_reranked_only_when_merging_partial_results(
    spark, small_blocks, n_questions, ranked_again
):
    queries = VECTORS[:n_questions]
    entries = np.tile(VECTORS[:300], (3, 1))
    hits_df = explode_hits(
        with_nearest_neighbors(
            make_vectors_df(spark, queries),
            make_vector_index(spark, entries, DIMENSION),
        )
    )
    assert ("Window" in get_physical_plan(hits_df)) == ranked_again
    assert_same_rows(hits_df, find_exact_neighbors(queries, entries, 4))


def make_long_texts(n_texts):
    """Generate synthetic texts of 200 words each."""
    word_id_matrix = np.random.default_rng(3).integers(500, size=(n_texts, 200))
    return [" ".join(f"w{n}" for n in word_ids) for word_ids in word_id_matrix]
