"""Tests for language identification on the sample documents and on synthetic languages."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support import table
from tillhouse.llm import queries
from tillhouse.llm.kneser_ney import ORDER, NgramBatch, estimate
from tillhouse.llm.language import fit_languages, with_language

DOCS_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"latin": "abcdefg", "greek": "αβγδεζη"}


def make_ngram_counts_df(spark, text: str):
    ngram_counts = Counter(
        NgramBatch.of(pa.array([text])).grams.view(np.int64).tolist()
    )
    rows = [("x", *entry) for entry in ngram_counts.items()]
    return table(spark, rows, "lang string, gram long, count long")


def predict_language(spark, text: str, model):
    return with_language(table(spark, [(text,)], "text string"), model).first()


def compute_reference_kneser_ney(training_text: str, text: str) -> list[float]:
    def get_ngrams(chars: str) -> list[str]:
        padded = f"{' ' * (ORDER - 1)}{chars} "
        return [padded[start : start + ORDER] for start in range(len(chars) + 1)]

    counts_by_order = [Counter(get_ngrams(training_text))]
    while len(counts_by_order) < ORDER:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        counts = counts_by_order[len(ngram) - 1]
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for candidate, count in counts.items() if candidate[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        backoff_mass = discount * len(context_counts) * compute_probability(ngram[1:])
        return (max(counts[ngram] - discount, 0) + backoff_mass) / sum(context_counts)

    return [compute_probability(ngram) for ngram in get_ngrams(text)]


def test_in_memory_model_matches_reference_kneser_ney(spark):
    training_text = make_random_text(1, 300, "abc語")
    text = make_random_text(2, 30, "abcd語")
    models = estimate(make_ngram_counts_df(spark, training_text)).load()
    batch = NgramBatch.of(pa.array(["other", f"1. {text.upper()}!"]))
    [probabilities] = models.probabilities(batch.grams[batch.bounds[1] :])
    assert probabilities == pytest.approx(
        compute_reference_kneser_ney(training_text, text), rel=1e-5
    )


def test_stored_model_tables_match_reference_kneser_ney(spark):
    training_text = make_random_text(1, 300, "abc語")
    text = make_random_text(2, 30, "abcd語")
    models = estimate(make_ngram_counts_df(spark, training_text))
    probabilities_by_ngram = dict(
        models.probabilities(make_ngram_counts_df(spark, text).select("gram")).collect()
    )
    probabilities = [
        probabilities_by_ngram[ngram][0]
        for ngram in NgramBatch.of(pa.array([text])).grams.view(np.int64)
    ]
    assert probabilities == pytest.approx(
        compute_reference_kneser_ney(training_text, text), rel=1e-5
    )


def test_model_retains_all_ngrams_and_probabilities_sum_to_one(spark):
    counts = make_ngram_counts_df(spark, make_random_text(1, 2000, "abcde"))
    models = estimate(counts).load()
    assert len(models.shares[0][-1].hashes) == counts.count()
    context = NgramBatch.of(pa.array(["abc"])).grams[2] << 16
    continuations = context | np.arange(1 << 16, dtype=np.uint64)
    assert models.probabilities(continuations).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    predictions = (
        queries.document_languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.05


def test_models_too_large_to_broadcast_give_same_predictions(
    spark, sample_dir, configure
):
    docs = with_conflicting_columns(queries.table(spark, sample_dir, "documents"))
    model = fit_languages(docs)
    broadcast_result = with_language(docs, model).orderBy("doc_id").toPandas()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    join_result = with_language(
        docs, replace(model, held_grams=model.models.n_grams // 4)
    )
    pd.testing.assert_frame_equal(
        join_result.orderBy("doc_id").toPandas(), broadcast_result, rtol=1e-5
    )


@pytest.mark.parametrize("held_grams", [10**6, 500])
def test_handles_edge_case_rows_and_unknown_languages(spark, held_grams):
    labelled_rows = [
        (n, make_random_text(n, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(200)
    ]
    edge_case_rows = [
        (1, None, "void"),
        (2, "", None),
        (None, "1 + \u0301", "void"),
        (3, "qrs " * 99, None),
    ]
    edge_case_rows += [
        (
            4,
            make_random_text(4, 500, "abcdefg")
            + " "
            + make_random_text(5, 200_000, "αβγδεζη"),
            None,
        )
    ] * 2
    indexed_rows = [
        (*row, index) for index, row in enumerate(edge_case_rows + labelled_rows)
    ]
    docs = with_conflicting_columns(
        table(spark, indexed_rows, f"{DOCS_SCHEMA}, place int")
    )
    model = fit_languages(docs, held_grams)
    assert model.models.languages == ["greek", "latin"]

    rows = with_language(docs, model).orderBy("place").drop("place").collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0, True)
    ] * 3
    assert rows[3].rejected and rows[3].lang_pred in ALPHABETS
    assert rows[4] == rows[5] and (rows[4].lang_pred, rows[4].rejected) == (
        "greek",
        False,
    )
    assert all(row.lang_pred == row.lang and row.node == "mine" for row in rows[6:])

    assert with_language(docs.limit(0), model).collect() == []
    untrained_model = fit_languages(docs.limit(0))
    assert predict_language(spark, "some text", untrained_model).lang_pred == "und"


def test_breaks_language_ties_alphabetically(spark):
    model = fit_languages(
        table(spark, [(1, "same text", "b"), (2, "same text", "a")], DOCS_SCHEMA)
    )
    prediction = predict_language(spark, "some text", model)
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)
