"""Tests for document tokenization, chunking and sequence packing."""

import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import assert_same_rows, table
from tillhouse.llm import queries
from tillhouse.llm.bins import best_fit_decreasing, lower_bound
from tillhouse.llm.packing import pack, assemble_sequences
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Encoder, tokenize_into_chunks

PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000a1é語😀.'",
    "  ",
    " '",
    "'s",
    "word",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@cache
def load_encoders(name: str = queries.TOKENIZER_FILE) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_reference_token_ids(text: str | None) -> list[int]:
    return [*load_encoders()[1].encode(text or "", add_special_tokens=False).ids, 0]


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [n for n, load in enumerate(loads) if load + first <= capacity]
    candidates = [
        (*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins
    ] + [(*loads, first)]
    return min(compute_min_bins(rest, capacity, candidate) for candidate in candidates)


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
@example(texts=["\n\n", "a"])
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = load_encoders(name)
    ids, offsets = encoder.encode(pa.array(["skipped ", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 24), st.lists(st.integers(0, 99), min_size=1, max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array(raw_lengths) % capacity + 1
    bins, offsets = best_fit_decreasing(lengths, capacity)
    assert (offsets + lengths).max() <= capacity
    bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
    assert (
        lengths.sum() / capacity
        <= bound
        <= compute_min_bins([*lengths], capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.bincount([34] * 30, minlength=101)) == 15
    assert lower_bound(np.bincount([80] * 10 + [25] * 8, minlength=101)) == 12


def test_exchanges_reduce_sequence_count_with_small_partitions(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 1500).tolist()
    pieces = table(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    baseline, with_exchanges = (
        pack(pieces, 100, partition_pieces=150, max_exchanges=n) for n in (0, 3)
    )
    baseline_count = count_gapless_sequences(baseline.pieces.collect(), 100)
    assert (
        with_exchanges.lower_bound
        <= count_gapless_sequences(with_exchanges.pieces.collect(), 100)
        < baseline_count
    )
    assert_same_rows(with_exchanges.pieces.select(*pieces.columns), pieces)
    certificates = with_exchanges.certificates.collect()
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    assert (
        sum(row.n_sequences for row in certificates if row.exchange == 0)
        == baseline_count
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_ids_do_not_skew_partitions(spark, doc_id):
    packing = pack(
        table(spark, [(doc_id, 0, 10)] * 1000, PIECES_SCHEMA), 10, partition_pieces=100
    )
    partition_sizes = [row.n_sequences for row in packing.certificates.collect()]
    assert len(partition_sizes) == 10 and max(partition_sizes) < 200
    assert count_gapless_sequences(packing.pieces.collect(), 10) == 1000


def test_pack_rejects_oversized_and_null_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(table(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECES_SCHEMA), 10)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (3, " a" * 63), (4, " a" * 64)]
    rows += [(5, make_random_text(5, 20_000)), (6, "twice"), (6, "twice")]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    pieces = tokenize_into_chunks(docs, get_tokenizer_path(), 64, 0).selectExpr(
        "*", "1 AS row", "1 AS offset"
    )
    packed = pack(pieces, 64).pieces
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    lengths = defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row.piece):
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
        lengths[row.doc_id].append(row.length)
    assert restored == {
        doc_id: get_reference_token_ids(text) * (2 if doc_id == 6 else 1)
        for doc_id, text in rows
    }
    assert (lengths[3], lengths[4]) == ([64], [1, 64])
    assert queries.build_packing_manifest(docs.limit(0)).collect() == []


def test_sample_documents_are_packed_with_minimal_padding(spark, sample_dir):
    expected = []
    for doc in queries.table(spark, sample_dir, "documents").collect():
        ids = np.array(get_reference_token_ids(doc.text), TOKEN_ID_DTYPE)
        for piece, stop in enumerate(range(len(ids), 0, -2048)[::-1]):
            tokens = ids[max(stop - 2048, 0) : stop]
            expected.append(
                (doc.doc_id, piece, stop - len(tokens), len(tokens), zlib.crc32(tokens))
            )
    rows = queries.packed_documents(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        count_gapless_sequences(rows, 2048) < sum(row.length for row in rows) / 2048 + 2
    )
