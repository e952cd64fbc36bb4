"""Tests for the guarantees of quantized, clustered and dimension-reduced indexes."""

import numpy as np
import pytest

from tests.support import (
    compute_pairwise_distances,
    make_vector_index,
    load_valid_vectors,
    make_vectors_df,
)
from tillhouse.plans.indexes import save_by_cell, save_compressed, save_reduced
from tillhouse.queries import indexes
from tillhouse.search.compression import dequantize_index
from tillhouse.search.reduction import project


@pytest.fixture(scope="module")
def saved(sample_dir):
    return load_valid_vectors(sample_dir, "saved_index")


def collect_embedding_matrix(df, key="doc_id"):
    return np.array([row.embedding for row in df.orderBy(key).collect()])


def assert_low_reconstruction_error(restored, original):
    assert (
        ((restored - original) ** 2).sum(axis=1) <= 0.001 * (original**2).sum(axis=1)
    ).all()


def test_compressed_sample_index_has_low_reconstruction_error(spark, sample_dir, saved):
    ids, vectors = saved
    rows = sorted(indexes.index_compress(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, position) for doc_id in ids for position in range(64)
    ]
    assert_low_reconstruction_error(
        np.reshape([row.restored for row in rows], (-1, 64)), vectors
    )


def test_compression_error_is_bounded_for_worst_case_at_any_scale(spark, folder):
    worst_case = np.r_[1.0, np.full(63, 0.499 / 127)]
    vectors = np.array(
        [worst_case * scale for scale in (0, 1, -1, 1e-42, 3e38)], dtype=np.float32
    )
    index = save_compressed(
        make_vector_index(spark, [*vectors, None, [1.0]], 64), folder
    )
    assert {len(row.codes) for row in index.entries.collect()} == {64}
    assert dict(index.entries.dtypes)["scale"] == "float"
    assert_low_reconstruction_error(
        collect_embedding_matrix(dequantize_index(index).entries), vectors.astype(float)
    )


def test_sample_index_clustering_converges(spark, sample_dir, saved):
    ids, vectors = saved
    rows = sorted(indexes.index_cells(spark, sample_dir).collect())
    doc_ids, cells, distances = map(np.array, zip(*rows))
    assert doc_ids.tolist() == ids and set(cells) == set(range(32))
    centroid_distances = compute_pairwise_distances(
        vectors, [vectors[cells == cell].mean(axis=0) for cell in range(32)]
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), cells], abs=1e-8
    )
    assert (centroid_distances.argmin(axis=1) == cells).mean() >= 0.97
    assert len(np.unique(np.c_[vectors, cells], axis=0)) == len(
        np.unique(vectors, axis=0)
    )


@pytest.mark.parametrize("n_distinct", [0, 5, 9])
def test_no_cell_is_empty_when_most_vectors_are_duplicates(spark, folder, n_distinct):
    distinct = [[float(n * n), 0.0] for n in range(n_distinct)]
    duplicates = [[0.0, 0.0], [-0.0, 0.0]] * 15_000 if distinct else []
    index = save_by_cell(
        make_vector_index(spark, distinct + duplicates, 2), folder, n_cells=8
    )
    cells = {row.cell for row in index.entries.select("cell").distinct().collect()}
    assert cells == set(range(min(n_distinct, 8)))


def test_sample_index_reduction_retains_maximum_variance(spark, sample_dir, saved):
    ids, vectors = saved
    rows = sorted(indexes.index_reduce(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, axis) for doc_id in ids for axis in range(16)
    ]
    coordinates = np.reshape([row.coordinate for row in rows], (-1, 16))
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.lstsq(centred, coordinates)[0]
    assert axes.T @ axes == pytest.approx(np.eye(16), abs=1e-9)
    assert centred @ axes == pytest.approx(coordinates, abs=1e-9)
    assert (coordinates**2).sum() == pytest.approx(
        (np.linalg.svdvals(centred)[:16] ** 2).sum()
    )
    assert len(np.unique(coordinates, axis=0)) == len(np.unique(vectors, axis=0))


def test_queries_use_same_projection_as_index_entries(spark, folder):
    vectors = (1000 + np.random.default_rng(0).normal(size=(50, 6))).astype(np.float32)
    index = save_reduced(make_vector_index(spark, vectors, 6), folder, n_axes=2)
    queries_df = project(
        make_vectors_df(spark, [*vectors, [1.0]]), index.parts["projection"]
    )
    assert (
        collect_embedding_matrix(queries_df.dropna(), "request_id")
        == collect_embedding_matrix(index.entries)
    ).all()
