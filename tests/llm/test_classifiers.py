"""Tests for the toxicity and quality classifiers. Inline texts and insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import table, make_texts_df
from tillhouse.llm import queries
from tillhouse.llm.examples import SampleLimits, sample_examples
from tillhouse.llm.ftrl import FtrlTrainer
from tillhouse.llm.network import MlpTrainer, fit_temperature
from tillhouse.llm.numeric import sigmoid
from tillhouse.llm.quality import fit_quality, with_quality
from tillhouse.llm.toxicity import fit_toxicity, with_toxicity
from tillhouse.llm.word_vectors import fit_word_vectors
from tillhouse.llm.words import TokenizedTexts

DOCS = "doc_id long, text string"
LABELS = "doc_id long, label int"
CLASSIFIERS = [(fit_toxicity, with_toxicity, 0.0), (fit_quality, with_quality, 0.5)]


def test_tokenizer_splits_on_whitespace_then_punctuation():
    def to_token_lists(tokens: TokenizedTexts) -> list[list[str]]:
        codes_per_text = np.split(tokens.codes, tokens.bounds[1:-1])
        return [tokens.vocabulary.take(codes).to_pylist() for codes in codes_per_text]

    tokens = TokenizedTexts.of(
        pa.array(["skipped", " Él,dijo\x0b-- ", "", "a\xa0b"])[1:]
    )
    assert to_token_lists(tokens) == [["Él,dijo", "--"], [], ["a\xa0b"]]
    assert to_token_lists(tokens.plain()) == [["él", "dijo"], [], ["a", "b"]]


def test_ftrl_learns_sparse_weights_on_informative_features():
    rng = np.random.default_rng(1)
    rows = [np.append(0, 1 + rng.choice(300, 20, replace=False)) for _ in range(1000)]
    labels = np.array([7 in row or 9 in row for row in rows])
    weights = FtrlTrainer(l1=2).fit(
        [(row, np.ones(len(row))) for row in rows], labels, 301
    )
    assert np.flatnonzero(weights > 1).tolist() == [7, 9]
    assert np.count_nonzero(weights) < 30


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2000, 2))
    labels = points.prod(axis=1) > 0
    network = MlpTrainer(steps=1000).fit(points[:1500], labels[:1500])
    assert ((network.logits(points[1500:]) > 0) == labels[1500:]).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    texts = ["the cat purrs", "the kitten purrs", "heavy rain falls"] * 20
    docs = make_texts_df(spark, dict(enumerate(texts)))
    vectors = fit_word_vectors(docs.coalesce(1))
    cat, kitten, rain = vectors.pool(pa.array(["cat", "kitten", "rain"]))[:, :32]
    assert cat @ kitten > cat @ rain + 0.3
    assert (fit_word_vectors(docs.repartition(3)).table == vectors.table).all()


def test_sampling_respects_limits_and_downsamples_only_majority_class(spark):
    docs = make_texts_df(spark, {doc_id: f"text {doc_id:05}" for doc_id in range(2000)})
    labels = table(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(2000)] * 2, LABELS
    )
    sample = sample_examples(docs.union(docs), labels, SampleLimits(200, 10**6))
    texts, sampled_labels = sample.collect(col("text"))
    assert sampled_labels.sum() == 40 and len(sampled_labels) <= 200
    assert np.exp(sample.prior_shift) == pytest.approx(100 / 1960)
    capped_texts, _ = sample_examples(docs, labels, SampleLimits(200, 505)).collect(
        col("text")
    )
    assert capped_texts.to_pylist() == texts.to_pylist()[:50]


def test_skip_grams_distinguish_toxic_from_benign_word_order(spark):
    def make_text(doc_id: int) -> str:
        first, second = ("you", "turnip") if doc_id % 2 else ("turnip", "you")
        return f"{make_random_text(doc_id, 20)} {first} {make_random_text(-doc_id, 1)} {second} {make_random_text((doc_id,), 20)}"

    docs = make_texts_df(spark, {doc_id: make_text(doc_id) for doc_id in range(300)})
    model = fit_toxicity(docs, table(spark, [(n, n % 2) for n in range(200)], LABELS))
    scores = model.probabilities(pa.array(map(make_text, range(200, 300))))
    assert scores[::2].max() < 0.3 < scores[1::2].min()
    assert len(model.features) < 20


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir, query, label):
    labels = queries.load_labels(spark, sample_dir, label)
    predictions = query(spark, sample_dir).join(labels, "doc_id", "left").toPandas()
    assert len(predictions) == queries.table(spark, sample_dir, "documents").count()
    held_out = predictions[predictions.held_out].dropna()
    recalls = (held_out.predicted == held_out.label).groupby(held_out.label).mean()
    assert recalls.min() > 0.7 and recalls.max() > 0.95


@pytest.mark.parametrize(("fit", "with_score", "uninformed"), CLASSIFIERS)
def test_scores_edge_case_rows_without_truncation(spark, fit, with_score, uninformed):
    normal_rows = [
        (n, make_random_text(n, 30) + " GRR!!" * 30 * (n % 2)) for n in range(10, 130)
    ]
    long_text = make_random_text("long", 30_000) + " GRR!!" * 30_000
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, long_text),
        (4, make_random_text(4, 30)),
        (4, make_random_text(4, 30)),
    ]
    docs = with_conflicting_columns(table(spark, edge_case_rows + normal_rows, DOCS))
    labels = [(n, n % 2) for n, _ in normal_rows] + [
        (None, 1),
        (5, None),
        (4, 7),
        (11, 0),
        (999, 1),
    ]
    model = fit(docs, table(spark, labels, LABELS))

    rows = with_score(docs, model, "score").collect()
    assert [row[:2] for row in rows] == edge_case_rows + normal_rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "score"
    )
    (
        null_score,
        empty_score,
        blank_score,
        long_score,
        original_score,
        duplicate_score,
    ) = (row.score for row in rows[:6])
    assert 0 <= null_score == empty_score == blank_score < 0.3
    assert long_score > 0.5 > original_score == pytest.approx(duplicate_score)

    assert with_score(docs.limit(0), model).collect() == []
    untrained_model = fit(docs.limit(0), table(spark, [], LABELS))
    assert untrained_model.probabilities(pa.array(["", "any text"])).tolist() == [
        0,
        uninformed,
    ]
