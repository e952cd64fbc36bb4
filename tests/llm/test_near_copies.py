"""Tests for near-duplicate document grouping, checked against a brute-force reference."""

import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    replace_words,
    compute_component_ids,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, table, make_texts_df
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.joins import BROADCAST_ROWS_CONF
from tillhouse.llm.near_copies import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillhouse.llm.numeric import lengths_to_bounds, mix64
from tillhouse.llm.superminhash import ShingleSets, compute_signatures


def make_shingle_sets(sets: list[np.ndarray]) -> ShingleSets:
    return ShingleSets(
        mix64(np.concatenate(sets).astype(np.uint64)),
        lengths_to_bounds([*map(len, sets)]),
    )


def find_groups_brute_force(texts: dict[int, str]) -> list[tuple]:
    def get_shingles(text: str) -> set[tuple]:
        words = re.findall(rb"\S+", text.encode().lower())
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, len(words) > 0))
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(shingle_sets.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    component_ids = compute_component_ids(shingle_sets, edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def test_early_termination_does_not_change_signatures():
    shingle_sets = make_shingle_sets([np.arange(size) for size in (1, 3, 0, 40, 200)])
    length = 16
    expected = np.full((5, length), length << 32)
    for set_index, signature in enumerate(expected):
        for hashes in np.transpose(
            [mix64(shingle_sets[set_index], rank) for rank in range(length)]
        ).tolist():
            permutation = list(range(length))
            for rank, hash_value in enumerate(hashes):
                swap_index = rank + ((hash_value >> 32) * (length - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
                )
    assert (compute_signatures(shingle_sets, length) == expected).all()


def test_signatures_estimate_jaccard_with_less_variance_than_minhash():
    pairs = [
        100 * trial + start + np.arange(30) for trial in range(500) for start in (0, 10)
    ]
    signatures = compute_signatures(make_shingle_sets(pairs), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_sample_document_groups_match_reference_sql(spark, sample_dir):
    groups = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir)


def test_large_clusters_chains_and_shared_passages_match_brute_force_with_small_blocks(
    spark, configure
):
    rng = random.Random(1)
    base_text = make_random_text("crowd", 120)
    chain_words = make_random_text("chain", 400).split()
    variants = [
        replace_words(base_text, *rng.sample(range(120), n % 7), mark=n)
        for n in range(70)
    ]
    texts = (
        variants
        + [replace_words(variant, rng.randrange(120)) for variant in variants]
        + [base_text] * 100
    )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{make_random_text('passage', 60)} {make_random_text(n, 5 + n % 30)}"
        for n in range(80)
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["Ab\tcd", "ab  CD ", "É", "é", "a\xa0b", "a b", "", " "]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -5))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_ROWS_CONF, 0)
    groups = group_near_duplicates(
        make_texts_df(spark, texts), MinHashConfig(block_shingles=3000)
    )
    assert_same_rows(groups, find_groups_brute_force(texts))


def test_handles_edge_case_rows(spark):
    long_text = make_random_text("long", 150_000)
    text = make_random_text(1, 50)
    rows = [(1, None), (2, ""), (None, text), (3, text), (3, text), (4, text.upper())]
    rows += [
        (5, long_text),
        (6, replace_words(long_text, 149_000)),
        (7, long_text[:99_999] + " " + make_random_text(7, 130_000)),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    expected = [
        (1, 1, True),
        (2, 2, True),
        (None, None, True),
        (3, 3, True),
        (3, 3, True),
    ]
    expected += [(4, 3, False), (5, 5, True), (6, 5, False), (7, 7, True)]
    assert_same_rows(group_near_duplicates(docs).drop("n_shingles"), expected)
    assert drop_near_duplicates(docs.limit(0)).collect() == []
