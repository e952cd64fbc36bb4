"""End-to-end CLI tests, from record ingestion to question answering."""

import json
from datetime import datetime

import pytest

from tests.support import (
    RECORD_SCHEMA,
    assert_same_rows,
    make_bronze_df,
    make_messages_df,
    make_requests_df,
    make_sale,
    table,
    make_texts_df,
)
from tillhouse.cli import main
from tillhouse.plans import layers
from tillhouse.sources.keyed import read_keyed_table
from tillhouse.sources.tables import overwrite_table, read_table


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a CLI runner that expands @name to a path in the test folder and returns stdout."""

    def run_command(command, *extra_args):
        main(
            [arg.replace("@", f"{folder}/") for arg in command.split()]
            + list(extra_args)
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_ingestion_to_answer(spark, folder, run):
    day = datetime(2024, 3, 1)
    records = [
        ("ann", "atlas", "Books", 2.675, 2, day),
        ("bo", "lamp", "home", 30.0, 1, day),
    ]
    overwrite_table(table(spark, records, RECORD_SCHEMA), f"{folder}/records")
    run("publish @records @topic")
    run("ingest @topic @bronze --start earliest --available-now")
    run("compact @bronze")
    run("catch-up @topic @bronze")
    run("refresh @bronze @silver @gold @index")
    run("backfill @bronze @silver 2024-03-01 2024-03-02")
    run("track index @topic @live --start earliest --available-now")
    assert run("status @live") == run("status @index") and run("retired @live") == ""
    assert "35.34" in run("reconcile @topic @bronze @silver @gold @index")
    assert json.loads(run("status @index"))["searchable"] == 2
    answer = run("ask @index --k 1", "How are books doing?")
    assert answer == "Total sales for category books is 5.34\n"
    erase_output = run("erase @bronze @silver @gold @index 2024-04-01")
    assert erase_output == run("retired @bronze") + run("retired @silver") != ""
    assert json.loads(run("status @index"))["searchable"] == 0


def test_concurrency_limits_are_passed_to_embedder(run, monkeypatch):
    embedders = []
    monkeypatch.setattr(
        layers, "rebuild_index", lambda *args: embedders.append(args[-1])
    )
    run(
        "index @gold @index --embedder https://models.invalid small 8 --tasks 3 --calls-per-task 2"
    )
    assert [(embedder.tasks, embedder.calls_per_task) for embedder in embedders] == [
        (3, 2)
    ]


def test_messages_load_incrementally_into_tables_built_from_history(spark, folder, run):
    overwrite_table(make_bronze_df(spark, [make_sale()]), f"{folder}/bronze")
    overwrite_table(
        make_messages_df(spark, [make_sale(quantity=2), b"not json"]), f"{folder}/topic"
    )
    run("tables @bronze @silver @gold")
    run("start-gold @silver @live")
    run("track gold @topic @live --start earliest --available-now")
    run("load-silver @topic @silver")
    run("ingest-silver @topic @streamed @quarantine --start earliest --available-now")
    assert_same_rows(
        read_keyed_table(spark, f"{folder}/live"), [("books", 2, 30.0, "updated")]
    )
    table_names = "silver", "streamed", "quarantine"
    assert [read_table(spark, f"{folder}/{name}").count() for name in table_names] == [
        2,
        1,
        1,
    ]


def test_answers_batch_and_streaming_requests_from_text_index(spark, folder, run):
    overwrite_table(
        make_texts_df(spark, {1: "lamps sell well", 2: "atlases don't"}),
        f"{folder}/texts",
    )
    overwrite_table(make_requests_df(spark, ["Lamps?"]), f"{folder}/requests")
    run("replace-index @texts @index")
    run("merge-index @texts @index")
    run("answer @requests @index @answers")
    run("answer-stream @requests @index @streamed --available-now")
    for name in ("answers", "streamed"):
        (row,) = read_table(spark, f"{folder}/{name}").collect()
        assert row.answer == "lamps sell well\n\natlases don't"


def test_runs_predefined_query_by_name(run, sample_dir):
    assert "unknown_category" in run("query quality.contract_violations", sample_dir)
    with pytest.raises(SystemExit):
        run("query quality.no_such_query", sample_dir)


def test_status_fails_without_an_index(run):
    with pytest.raises(FileNotFoundError):
        run("status @index")
