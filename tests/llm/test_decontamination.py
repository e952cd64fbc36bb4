"""Tests for benchmark contamination detection. Inline benchmark items are synthetic."""

import math
import random
import re

import numpy as np
from pyspark.sql.functions import array, arrays_overlap, col, transform, xxhash64

from tests.llm.support import replace_words, make_random_text, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, table, make_texts_df
from tillhouse.llm import queries
from tillhouse.llm.decontamination import flag_contamination, find_leaks
from tillhouse.llm.joins import BROADCAST_ROWS_CONF
from tillhouse.llm.simhash import build_block_keys, compute_window_fingerprints

ITEMS_SCHEMA = "item_id long, text string"


def find_leaks_brute_force(texts: dict[int, str], items: list[str]) -> list[tuple]:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def get_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    shingle_sets = [get_shingles(tokenize(item)) for item in items]
    leaks = []
    for item_id, item_shingles in enumerate(shingle_sets):
        inverse_freq = {
            shingle: len(items) / sum(shingle in shingles for shingles in shingle_sets)
            for shingle in item_shingles
        }
        weights = {
            shingle: round(1000 * math.log1p(inverse_freq[shingle]))
            for shingle in item_shingles
        }
        window_size = len(tokenize(items[item_id])) + 2 * math.ceil(
            len(tokenize(items[item_id])) / 8
        )
        for doc_id, words in zip(texts, map(tokenize, texts.values())):
            if item_shingles & get_shingles(words):
                overlaps = (
                    item_shingles & get_shingles(words[start : start + window_size])
                    for start in range(len(words))
                )
                best_score = max(
                    sum(map(weights.get, overlap)) for overlap in overlaps
                ) / sum(weights.values())
                leaks += [(doc_id, item_id, best_score)] * (best_score >= 0.75)
    return leaks


def make_even_and_odd_offset_texts(copies: list[list[str]]) -> dict[int, str]:
    return dict(
        enumerate(prefix + " ".join(copy) for copy in copies for prefix in ("", "so "))
    )


def assert_matches_brute_force(spark, texts: dict[int, str], items: list[str]) -> None:
    leaks = find_leaks(
        make_texts_df(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_same_rows(leaks.drop("first_word"), find_leaks_brute_force(texts, items))


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    words_df = table(spark, [(make_random_text(1, 40).split(),)], "words array<string>")
    window_sizes = [1, 4, 11, 31]
    [hashes] = words_df.select(transform("words", lambda word: xxhash64(word))).first()
    bits = np.array(hashes + [0] * 31)[:, None] >> np.arange(64) & 1

    def compute_simhash(start: int, size: int) -> int:
        return int(
            ((2 * bits[start : start + size].sum(axis=0) > size) << np.arange(64)).sum()
        )

    expected = [
        (start, *(compute_simhash(start, size) for size in window_sizes))
        for start in range(0, 40, 3)
    ]
    assert_same_rows(
        compute_window_fingerprints(words_df, window_sizes, stride=3), expected
    )


def test_fingerprints_within_hamming_radius_share_a_block_key(spark):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    flip_masks = np.bitwise_or.reduce(1 << rng.integers(0, 64, (3000, 3)), axis=1)
    pairs = table(
        spark,
        zip(fingerprints.tolist(), (fingerprints ^ flip_masks).tolist()),
        "one long, other long",
    )
    for n_blocks in 4, 6:
        keys = [
            array(*build_block_keys(col(name), 0, 3, n_blocks))
            for name in pairs.columns
        ]
        assert pairs.filter(~arrays_overlap(*keys)).isEmpty()


def test_exact_edited_and_partial_items_match_brute_force_with_low_broadcast_limit(
    spark, configure
):
    rng = random.Random(1)
    boilerplate = "which of the following statements is true of"
    items = [make_random_text(n, n) for n in (5, 6, 9, 14, 25, 33, 60, 200)]
    items += [f"{boilerplate} {make_random_text((n,), 6)}" for n in range(5)]
    passages = [boilerplate]
    for item in items:
        words, middle = item.split(), item.count(" ") // 2
        passages += [item, item.upper().replace(" ", ",\n"), " ".join(words[::-1])]
        passages += [replace_words(item, middle), " ".join(words[:middle])]
        for inserted in "x", make_random_text(0, 150):
            passages.append(" ".join([*words[:middle], inserted, *words[middle:]]))
    texts = {
        n: f"{make_random_text(('a', n), rng.randrange(4))} {passage} {make_random_text(('z', n), rng.randrange(4))}"
        for n, passage in enumerate(passages)
    }
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_ROWS_CONF, 2000)
    leaks = find_leaks(
        make_texts_df(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_same_rows(leaks.drop("first_word"), find_leaks_brute_force(texts, items))


def test_single_edit_matches_brute_force_for_any_position_and_item_length(spark):
    # Synthetic copies with one word inserted, substituted or deleted.
    items = [make_random_text(n, n) for n in range(5, 41)]
    copies = [
        words[:position] + added + words[position + n_dropped :]
        for words in map(str.split, items)
        for position in range(len(words))
        for added, n_dropped in ((["x"], 0), (["x"], 1), ([], 1))
    ]
    assert_matches_brute_force(spark, make_even_and_odd_offset_texts(copies), items)


def test_rare_words_of_templated_item_count_as_leak(spark):
    items = [
        f"{make_random_text('stock', 8)} {make_random_text(n, 3)}" for n in range(100)
    ]
    texts = make_even_and_odd_offset_texts([items[0].split()[-7:]])
    assert len(find_leaks_brute_force(texts, items)) == 2
    assert_matches_brute_force(spark, texts, items)


def test_insertions_that_exhaust_window_slack_match_brute_force(spark):
    # Synthetic copies with words inserted, up to one more than the window slack allows.
    items = [make_random_text(n, n) for n in range(5, 41)]
    copies = [
        words[:position] + ["x"] * n_added + words[position:]
        for words in map(str.split, items)
        for position in (len(words) // 4, len(words) // 2, 3 * len(words) // 4)
        for n_added in range(2, 2 * math.ceil(len(words) / 8) + 2)
    ]
    assert_matches_brute_force(spark, make_even_and_odd_offset_texts(copies), items)


def test_reordered_copies_of_repetitive_items_match_brute_force(spark):
    # Synthetic items from small vocabularies, copied with random rotations and insertions.
    rng, copies = random.Random(2), []
    items = [
        rng.choices(make_random_text((n, n_distinct), n_distinct).split(), k=n)
        for n in (6, 12, 20, 33, 70)
        for n_distinct in (2, 4, 12, 500)
    ]
    for words in items * 30:
        offset = rng.randrange(len(words))
        copy = words[offset:] + words[: offset + rng.randrange(5)]
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(copy))
            copy[position:position] = rng.choice(
                [["x"], copy[max(position - 4, 0) : position]]
            )
        copies.append(["y"] * rng.randrange(90) + copy + rng.choices(words, k=5))
    assert_matches_brute_force(
        spark, make_even_and_odd_offset_texts(copies), list(map(" ".join, items))
    )


def test_reports_position_of_earliest_best_match(spark):
    item = make_random_text("item", 32)
    docs = make_texts_df(
        spark,
        {1: f" {make_random_text(1, 25)} ".join([replace_words(item, 16), item, item])},
    )
    assert_same_rows(
        find_leaks(docs, table(spark, [(7, item)], ITEMS_SCHEMA)), [(1, 7, 1.0, 57)]
    )


def test_flags_contaminated_sample_documents_without_python_udfs(spark, sample_dir):
    items = queries.table(spark, sample_dir, "benchmark").collect()
    docs = queries.table(spark, sample_dir, "documents").collect()
    result_df = queries.contaminated_documents(spark, sample_dir)
    expected = [
        (doc.doc_id, any(item.text in doc.text for item in items)) for doc in docs
    ]
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
    assert "Python" not in get_physical_plan(result_df)


def test_finds_long_repetitive_item_without_trying_every_alignment(spark):
    docs = make_texts_df(spark, {1: "ha " * 60_000, 2: "ho " * 60_000})
    leaks = find_leaks(docs, table(spark, [(7, "ha " * 20_000)], ITEMS_SCHEMA))
    assert_same_rows(leaks, [(1, 7, 1.0, 0)])


def test_handles_edge_case_rows(spark):
    item = make_random_text("item", 30)
    items = [(8, item), (8, item), (7, item), (None, None), (1, ""), (2, "too short")]
    items = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, make_random_text(1, 40)),
        (4, make_random_text(4, 40)),
    ]
    contaminated_rows = [
        (None, item),
        (4, item),
        (5, item),
        (5, item),
        (6, f"{make_random_text(6, 200_000)} {item}"),
    ]
    docs = with_conflicting_columns(
        table(spark, clean_rows + contaminated_rows, "doc_id long, text string")
    )
    expected = [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows]
    expected += [(doc_id, True, 2, 7, 1.0) for doc_id, _ in contaminated_rows]
    assert_same_rows(flag_contamination(docs, items), expected)
    assert flag_contamination(docs, items.limit(0)).filter("contaminated").isEmpty()
