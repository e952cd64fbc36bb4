"""Integration tests for the five-stage corpus pipeline. Injected documents are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, table
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize


def test_pipeline_packs_clean_deduplicated_documents(spark, sample_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    benchmark_texts = [
        row.text for row in queries.table(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.table(spark, sample_dir, "documents")
    docs = docs.join(
        queries.table(spark, sample_dir, "labels"), "doc_id", "left"
    ).toPandas()
    is_packed = docs.doc_id.isin(packed_ids)
    is_contaminated = docs.text.map(
        lambda text: any(x in text for x in benchmark_texts)
    )
    assert docs.text[is_packed].is_unique and not is_packed[is_contaminated].any()
    assert (
        is_packed[docs.toxic == 1].mean() < 0.05
        and is_packed[docs.quality == 0].mean() < 0.1
    )
    is_clean = (
        (docs.toxic == 0)
        & (docs.quality == 1)
        & ~is_contaminated
        & ~docs.text.duplicated(keep=False)
    )
    assert is_packed[is_clean].mean() > 0.95


def test_each_stage_drops_only_expected_rows_and_preserves_schema(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    labelled = docs.join(queries.table(spark, sample_dir, "labels"), "doc_id").orderBy(
        "doc_id"
    )
    benchmark_texts = [
        row.text for row in queries.table(spark, sample_dir, "benchmark").collect()
    ]

    def select_texts(condition: str) -> list[str]:
        rows = labelled.where(
            f"{condition} AND n_chars > 2000 AND lang = 'en'"
        ).collect()
        return [
            row.text
            for row in rows
            if not any(item in row.text for item in benchmark_texts)
        ]

    clean_texts = list(dict.fromkeys(select_texts("toxic = 0 AND quality = 1")))
    rows = [
        (None, clean_texts[0]),
        (1, clean_texts[1]),
        (2, "\n".join(clean_texts[3:])),
    ]
    dropped_by_stage = {
        "toxicity": [(10, select_texts("toxic = 1 AND quality = 1")[0])],
        "quality": [
            (11, select_texts("toxic = 0 AND quality = 0")[0]),
            (20, None),
            (21, ""),
        ],
        "near_duplicates": [(1, clean_texts[1]), (12, clean_texts[1] + " more")],
        "decontamination": [(13, f"{clean_texts[2]} {benchmark_texts[0]}")],
    }
    rows += sum(dropped_by_stage.values(), [])
    input_df = table(spark, rows, "doc_id long, text string")
    input_df = current_df = with_conflicting_columns(
        input_df.selectExpr("*", "string(NULL) AS lang")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = materialize(stage(spark, current_df, sample_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert current_df.dtypes == input_df.dtypes
        assert_same_rows(current_df.select("doc_id", "text"), rows)
    packed_df = corpus_pipeline.pack_sequences(spark, current_df, sample_dir)
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), current_df.select("doc_id")
    )


def test_stages_after_quality_filter_keep_null_and_empty_texts(spark, sample_dir):
    docs = table(
        spark, [(1, None), (2, ""), (3, ""), (None, None)], "doc_id long, text string"
    )
    for _, stage in corpus_pipeline.STAGES[2:]:
        assert_same_rows(
            stage(spark, docs, sample_dir).select("doc_id"), docs.select("doc_id")
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, sample_dir, name, stage):
    docs = queries.table(spark, sample_dir, "documents").limit(0)
    assert stage(spark, docs, sample_dir).collect() == []
