"""Tests for near-duplicate embedding grouping, checked against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, table, make_vectors_df
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.itq import fit_quantizer, plan_tables, normalize_vectors
from tillhouse.llm.near_vectors import (
    VectorSimilarityConfig,
    group_near_duplicate_vectors,
)


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_itq_rotation_balances_bits_and_outperforms_random_rotation():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(
        rng.normal(2, np.geomspace(3, 0.3, 32), (3000, 32))
    )
    quantizer = fit_quantizer(unit_vectors)
    centred = unit_vectors - quantizer.centre
    rotation = quantizer.projection[:, :32]
    assert rotation.T @ rotation == pytest.approx(np.eye(32), abs=1e-9)
    assert np.abs((centred @ quantizer.projection > 0).mean(axis=0) - 0.5).max() < 0.1
    random_rotation = np.linalg.qr(rng.normal(size=(32, 32)))[0]
    assert np.abs(centred @ rotation).sum() > np.abs(centred @ random_rotation).sum()


@pytest.mark.parametrize("n_vectors", [10**4, 10**9])
@pytest.mark.parametrize("mean", [0, 1])
def test_hash_tables_find_pairs_at_threshold_without_duplicates(n_vectors, mean):
    rng = np.random.default_rng(1)
    sample, held_out = (
        normalize_vectors(rng.normal(mean, size=(n, 64))) for n in (2000, 300)
    )
    quantizer = fit_quantizer(sample)
    tables = plan_tables(quantizer, sample, n_vectors, cosine=0.9, recall=0.998)
    differing_bits = quantizer.codes(held_out) ^ quantizer.codes(
        rotate_vectors(held_out, 0.9, rng)
    )
    shares_bucket = (~(differing_bits[:, None] & tables.masks).any(axis=2)).any(axis=1)
    assert (
        shares_bucket & (np.bitwise_count(differing_bits).sum(axis=1) <= tables.radius)
    ).mean() > 0.98
    codes = quantizer.codes(held_out[:1])
    assert (
        sum(
            len(tables.candidates(codes, codes, n)[0]) for n in range(len(tables.masks))
        )
        == 1
    )


def test_dense_clusters_and_chains_match_brute_force_with_small_blocks(
    spark, configure
):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1200, 32)))
    chain = [base[:1]]
    while len(chain) < 30:
        chain.append(rotate_vectors(chain[-1], 0.94, rng))
    cluster = rotate_vectors(base[[1] * 150], 0.99, rng)
    matches = rotate_vectors(base[10:60], 0.93, rng)
    non_matches = rotate_vectors(base[60:110], 0.899, rng)
    vectors = rng.permutation(
        np.vstack([base, *chain, cluster, base[[2] * 200], 3 * matches, non_matches])
    )

    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    embeddings = make_vectors_df(spark, vectors.tolist(), "vec_id")
    assert_same_rows(
        group_near_duplicate_vectors(
            embeddings, VectorSimilarityConfig(block_rows=128)
        ),
        [
            (n, int(adjacency[n].sum()) - 1, root, n == root)
            for n, root in component_ids.items()
        ],
    )


def test_edge_case_vectors_match_reference_sql(spark, folder):
    nan, inf = float("nan"), float("inf")
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, 2.0],
    ] * 2
    vectors += [[1e30, 2.1e30], [1e-30, 2e-30], [-1.0, -2.0]]
    vectors += [[1.0, 2.0, 0.0], [1.0, 2.0, 0.1], [5.0]]
    embeddings = with_conflicting_columns(make_vectors_df(spark, vectors, "vec_id"))
    pq.write_table(embeddings.toArrow(), f"{folder}/embeddings.parquet")
    groups = queries.near_duplicate_embeddings(spark, folder)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, folder)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    vectors = [(None, [1.0]), (7, [1.0]), (7, [1.0])]
    df = table(spark, vectors, "vec_id long, embedding array<float>")
    assert_same_rows(
        group_near_duplicate_vectors(df),
        [(None, 0, None, True), *[(7, 1, 7, True)] * 2],
    )
    assert group_near_duplicate_vectors(df.limit(0)).collect() == []
