"""Tests that compare each search strategy with a brute-force baseline."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    compute_pairwise_distances,
    assert_same_rows,
    make_vector_index,
    get_physical_plan,
    make_vectors_df,
)
from tillhouse.plans.indexes import save_by_cell
from tillhouse.search import cells, exact, kernel
from tillhouse.search.approximate import with_approximate_nearest
from tillhouse.search.bounds import Cells
from tillhouse.search.cells import load_cell_stats, partition_index, route_queries
from tillhouse.search.exact import (
    find_pairs_within_radius,
    explode_hits,
    with_nearest_neighbors,
    with_nearest_neighbors_in_group,
)
from tillhouse.search.groups import group_similar_queries
from tillhouse.search.index import BLOCK_BYTES_CONF

DIMENSION = 8
INVALID_VECTORS = [None, [], [1.0], [math.nan] * DIMENSION]


def make_clustered_vectors(seed, count):
    """Generate clustered vectors, a third of them identical, including a zero vector and an outlier."""
    centroids = np.random.default_rng(0).normal(size=(12, DIMENSION))
    rng = np.random.default_rng(seed)
    vectors = centroids[rng.integers(12, size=count)] + 0.1 * rng.normal(
        size=(count, DIMENSION)
    )
    vectors[::3], vectors[1], vectors[2] = centroids[0], 0, 100
    return vectors.astype(np.float32)


ENTRIES = make_clustered_vectors(1, 600)
QUESTIONS = make_clustered_vectors(2, 300)


def find_exact_neighbors(queries, entries, k):
    return [
        (query_id, rank, int(doc_id), float(distances[doc_id]))
        for query_id, distances in enumerate(
            compute_pairwise_distances(queries, entries)
        )
        for rank, doc_id in enumerate(np.argsort(distances, kind="stable")[:k], 1)
    ]


@pytest.fixture
def small_blocks(configure):
    configure(BLOCK_BYTES_CONF, 80 * 8 * DIMENSION)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["one block", "many blocks"])
def any_blocks(request):
    if request.param == "many blocks":
        request.getfixturevalue("small_blocks")


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 1000),
    n_entries=st.sampled_from([1, 3, 50, 5000]),
    k=st.sampled_from([1, 4, 20]),
    scale=st.sampled_from([1e-5, 0.1, 1.0, 2.0**50]),
    offset=st.sampled_from([0.0, 1e6]),
)
def test_kernel_is_exact_with_ties_and_large_offsets(seed, n_entries, k, scale, offset):
    grid = (
        np.random.default_rng(seed).integers(-3, 4, size=(n_entries + 20, 4)) * scale
        + offset
    )
    queries, entries = grid[:20], grid[20:]
    block = kernel.SearchBlock(queries, entries)
    actual = zip(*(values.tolist() for values in kernel.knn_search(block, k)))
    assert list(actual) == [
        (query_id, *hit)
        for query_id, _, *hit in find_exact_neighbors(queries, entries, k)
    ]

    radius = float(np.round(2 * scale**2, 9))
    batches = kernel.radius_search(block, radius)
    actual_pairs = sorted(
        pair for rows, columns, _ in batches for pair in zip(rows, columns)
    )
    assert actual_pairs == list(
        zip(*np.nonzero(compute_pairwise_distances(queries, entries) <= radius))
    )


def test_small_index_search_avoids_shuffle(spark):
    index = make_vector_index(spark, [*ENTRIES, *INVALID_VECTORS], DIMENSION)
    hits_df = explode_hits(
        with_nearest_neighbors(
            make_vectors_df(spark, [*QUESTIONS, *INVALID_VECTORS]), index
        )
    )
    assert "Exchange" not in get_physical_plan(hits_df)
    assert_same_rows(hits_df, find_exact_neighbors(QUESTIONS, ENTRIES, 4))


@pytest.mark.parametrize(("n_questions", "k"), [(5, 4), (300, 4), (300, 100)])
def test_large_index_search_matches_brute_force(spark, small_blocks, n_questions, k):
    index = make_vector_index(spark, [*ENTRIES, *INVALID_VECTORS], DIMENSION)
    queries_df = make_vectors_df(spark, [*QUESTIONS[:n_questions], *INVALID_VECTORS])
    rows = with_nearest_neighbors(queries_df, index, k, carry=["text"]).collect()
    hits = [
        (row.request_id, rank, *hit)
        for row in rows
        for rank, hit in enumerate(row.hits, 1)
    ]
    expected = find_exact_neighbors(QUESTIONS[:n_questions], ENTRIES, k)
    assert len(rows) == n_questions + len(INVALID_VECTORS)
    assert_same_rows(hits, [(*hit, str(hit[2])) for hit in expected])


def test_grouped_search_matches_only_entries_in_same_group(spark, any_blocks):
    index = make_vector_index(spark, ENTRIES, DIMENSION)
    index = replace(
        index, entries=index.entries.selectExpr("*", "doc_id DIV 400 AS edition")
    )
    queries_df = make_vectors_df(spark, [*QUESTIONS, None]).selectExpr(
        "*", "request_id % 3 AS edition"
    )
    expected = [
        (query_id, rank, position + 400 * edition, distance)
        for edition, entries in enumerate(np.split(ENTRIES, [400]))
        for query_id, rank, position, distance in find_exact_neighbors(
            QUESTIONS, entries, 4
        )
        if query_id % 3 == edition
    ]
    assert_same_rows(
        explode_hits(with_nearest_neighbors_in_group(queries_df, index, "edition")),
        expected,
    )


def test_radius_search_finds_all_pairs_within_radius(spark, any_blocks):
    distances = compute_pairwise_distances(QUESTIONS, ENTRIES)
    radius = float(np.sort(distances[4])[5])
    pairs_df = find_pairs_within_radius(
        make_vectors_df(spark, QUESTIONS),
        make_vector_index(spark, ENTRIES, DIMENSION),
        radius,
    )
    expected_pairs = np.argwhere(distances <= radius).tolist()
    assert_same_rows(
        pairs_df, [(i, j, float(distances[i, j])) for i, j in expected_pairs]
    )


def test_cell_pruning_is_selective_without_false_negatives(spark):
    index = partition_index(make_vector_index(spark, ENTRIES, DIMENSION))
    entry_cells = np.array(
        [row.cell for row in index.entries.orderBy("doc_id").collect()]
    )
    distances = compute_pairwise_distances(QUESTIONS, ENTRIES)
    bounds = np.sort(distances, axis=1)[:, 9]
    probe_mask = load_cell_stats(index).reachable(QUESTIONS.astype(float), bounds)
    assert probe_mask[:, entry_cells][distances <= bounds[:, None]].all()
    assert probe_mask.mean() < 0.2


def test_approximate_search_meets_recall_target_on_unclustered_data(spark, folder):
    entries, queries = np.split(
        np.random.default_rng(3).random((2800, 32), np.float32), [2000]
    )
    index = save_by_cell(make_vector_index(spark, entries, 32), folder)
    hits = explode_hits(
        with_approximate_nearest(make_vectors_df(spark, queries), index)
    ).collect()
    distances = compute_pairwise_distances(queries, entries)
    kth_distances = np.sort(distances, axis=1)[:, 3]
    assert (
        len({(hit.request_id, hit.doc_id) for hit in hits})
        == len(hits)
        == 4 * len(queries)
    )
    assert all(hit.distance == distances[hit.request_id, hit.doc_id] for hit in hits)
    assert (
        np.mean([hit.distance <= kth_distances[hit.request_id] for hit in hits]) >= 0.93
    )


def test_approximate_search_meets_recall_target_at_max_fan_out(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(cells, "FAN_OUT", 8)
    configure(BLOCK_BYTES_CONF, 1000 * 8 * 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))[np.arange(12_600) % 300] + rng.normal(
        size=(12_600, 16)
    )
    entries, queries = np.split(vectors.astype(np.float32), [12_000])
    index = partition_index(make_vector_index(spark, entries, 16))
    assert index.entries.select("cell", "subcell").distinct().count() > 100

    hits = explode_hits(
        with_approximate_nearest(make_vectors_df(spark, queries), index)
    ).collect()
    kth_distances = np.partition(
        compute_pairwise_distances(queries, entries), 3, axis=1
    )[:, 3]
    assert len(hits) == 4 * len(queries)
    assert (
        np.mean([hit.distance <= kth_distances[hit.request_id] for hit in hits]) >= 0.93
    )


def test_query_is_never_routed_to_same_cell_twice(spark):
    index = partition_index(make_vector_index(spark, ENTRIES, DIMENSION))
    cell_stats = load_cell_stats(index)
    queries_df = exact.filter_valid_queries(make_vectors_df(spark, QUESTIONS), index)
    first_pass_df = route_queries(
        queries_df,
        index,
        cell_stats,
        lambda stats, vectors, _: stats.closest(vectors, 3, 1),
    )
    second_pass_df = route_queries(first_pass_df, index, cell_stats, Cells.reachable)
    probes_df = first_pass_df.union(second_pass_df).selectExpr(
        "request_id", "explode(flatten(stops.cells))"
    )
    nonempty_cells = np.flatnonzero(cell_stats.sizes).tolist()
    assert_same_rows(
        probes_df, [(n, cell) for n in range(len(QUESTIONS)) for cell in nonempty_cells]
    )


def test_queries_are_deduplicated_before_search(spark, small_blocks, monkeypatch):
    query_counts = []
    original_search = exact.broadcast.match_few_questions

    def search_spy(queries_df, *args):
        query_counts.append(queries_df.count())
        return original_search(queries_df, *args)

    monkeypatch.setattr(exact.broadcast, "match_few_questions", search_spy)
    queries = np.tile(QUESTIONS[:3], (50, 1))
    result_df = with_nearest_neighbors(
        make_vectors_df(spark, queries), make_vector_index(spark, ENTRIES, DIMENSION)
    )
    assert_same_rows(explode_hits(result_df), find_exact_neighbors(queries, ENTRIES, 4))
    assert query_counts == [3]


def test_search_reads_only_probed_cell_partitions(spark, folder, configure):
    index = save_by_cell(make_vector_index(spark, ENTRIES, DIMENSION), folder)
    # With this block size, the index is classified as large without a scan to measure it.
    configure(BLOCK_BYTES_CONF, 16 * 8 * DIMENSION)
    cell_stats = load_cell_stats(index)
    query = QUESTIONS[4:5].astype(float)
    bound = np.sort(compute_pairwise_distances(query, ENTRIES))[:, 9]
    pruned_cells = np.flatnonzero(
        ~cell_stats.closest(query, 6, 4) & ~cell_stats.reachable(query, bound)
    )
    pruned_files = [
        file
        for cell in pruned_cells
        for file in Path(folder).rglob(f"cell={cell}/*.parquet")
    ]
    for file in pruned_files:
        file.write_bytes(b"damaged for the test")
    hits_df = explode_hits(
        with_nearest_neighbors(make_vectors_df(spark, QUESTIONS[4:5]), index)
    )
    assert len(pruned_files) > len(cell_stats.sizes) / 2
    assert_same_rows(hits_df, find_exact_neighbors(QUESTIONS[4:5], ENTRIES, 4))


def test_similarity_grouping_handles_long_chains_and_dense_clusters(spark, any_blocks):
    rng = np.random.default_rng(4)
    chain = np.outer(np.arange(300) * 0.25, np.eye(DIMENSION)[0])
    dense_cluster = 50 + 0.01 * rng.normal(size=(200, DIMENSION))
    duplicates = np.full((150, DIMENSION), -9.0)
    singletons = 10 + 20 * rng.random((40, DIMENSION))
    labels = np.r_[[0] * 300, [1] * 200, [2] * 150, 3:43]
    order = rng.permutation(len(labels))
    vectors, labels = (
        np.r_[chain, dense_cluster, duplicates, singletons][order].astype(np.float32),
        labels[order],
    )

    groups_df = group_similar_queries(
        make_vectors_df(spark, [*vectors, *INVALID_VECTORS]), DIMENSION, 0.1
    )
    members = [np.flatnonzero(labels == label).tolist() for label in labels]
    assert_same_rows(
        groups_df,
        [(n, member_ids[0], len(member_ids)) for n, member_ids in enumerate(members)],
    )
