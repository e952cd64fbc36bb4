"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

import os
import random
import shutil
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day, length

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_bronze_df,
    make_messages_df,
    get_physical_plan,
    make_sale,
    table,
)
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.indexing import inspect_entries
from tillhouse.plans.incremental import build_totals
from tillhouse.plans.indexes import replace_index
from tillhouse.queries import ingest_sql, live_sql, quality_sql
from tillhouse.queries.inputs import Inputs
from tillhouse.schemas import (
    POSITION_COLUMNS,
    POSITIONED_TRANSACTION_SCHEMA,
    SILVER_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tillhouse.sources.bronze import compact_bronze, read_bronze
from tillhouse.sources.indexes import load_index
from tillhouse.sources.keyed import read_keyed_table
from tillhouse.sources.tables import append_table, read_table
from tillhouse.sources.topics import FolderTopic, KafkaTopic
from tillhouse.streaming import totals
from tillhouse.streaming.answers import start_index_stream
from tillhouse.streaming.ingest import ingest, ingest_deduplicated, ingest_silver
from tillhouse.streaming.runs import (
    CATCH_UP,
    RunConfig,
    await_all,
    get_checkpoint_path,
    for_each_batch,
)
from tillhouse.streaming.sessions import read_sessions, start_sessions_stream


@pytest.fixture
def topic(folder):
    return FolderTopic(f"{folder}/topic")


@pytest.fixture
def out(folder):
    return f"{folder}/out"


def delete_last_commit(path):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(get_checkpoint_path(path), "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_roughly(sample_dir, topic):
    """Run a job on the shuffled sample messages in two batches, with a simulated crash in between."""
    messages = pq.read_table(f"{sample_dir}/topic_messages.parquet")
    indices = random.Random(1).sample(range(len(messages)), len(messages))
    Path(topic.path).mkdir()

    def run(start_job, *output_paths):
        for batch_num, batch_indices in enumerate(
            [indices[::3], indices[1::3] + indices[2::3]]
        ):
            pq.write_table(
                messages.take(batch_indices), f"{topic.path}/{batch_num}.parquet"
            )
            queries = start_job()
            await_all(queries if isinstance(queries, list) else [queries])
            if batch_num == 0:
                for path in output_paths:
                    delete_last_commit(path)

    return run


def test_bronze_ingests_each_message_exactly_once(
    spark, topic, out, run_roughly, sample_dir
):
    run_roughly(lambda: ingest(spark, topic, out, CATCH_UP, keep_position=True), out)
    bronze_df = read_bronze(spark, out, POSITIONED_TRANSACTION_SCHEMA)
    assert_matches_sql(bronze_df, ingest_sql.POSITIONED_BRONZE, sample_dir)


def test_routes_messages_to_silver_or_quarantine(
    spark, topic, out, run_roughly, sample_dir
):
    quarantine_path = f"{out}-quarantine"
    run_roughly(
        lambda: ingest_silver(spark, topic, out, quarantine_path, CATCH_UP),
        out,
        quarantine_path,
    )
    assert_matches_sql(
        read_table(spark, out, SILVER_SCHEMA), live_sql.STREAMED_SILVER, sample_dir
    )
    payload_size = length("value").alias("n_bytes")
    quarantined_df = read_table(spark, quarantine_path).select(
        *POSITION_COLUMNS, "reason", payload_size
    )
    assert_matches_sql(quarantined_df, quality_sql.QUARANTINED_MESSAGES, sample_dir)


@pytest.mark.parametrize(
    ("job", "read", "sql"),
    [
        (ingest_deduplicated, read_table, live_sql.DEDUPLICATED_TRANSACTIONS),
        (totals.start_hourly_sales_stream, read_keyed_table, live_sql.HOURLY_SALES),
        (totals.start_violations_stream, read_keyed_table, live_sql.HOURLY_VIOLATIONS),
        (start_sessions_stream, read_sessions, live_sql.SESSIONS),
    ],
    ids=["first sightings", "hourly sales", "violations", "sessions"],
)
def test_state_recovers_after_crash(
    spark, topic, out, run_roughly, sample_dir, job, read, sql
):
    run_roughly(lambda: job(spark, topic, out, CATCH_UP), out)
    assert_matches_sql(read(spark, out), sql, sample_dir)


def test_gold_is_idempotent_on_batch_replay(spark, topic, out, run_roughly, sample_dir):
    build_totals(Inputs(spark, sample_dir).silver(), out, ["category"])
    run_roughly(lambda: totals.start_gold_stream(spark, topic, out, CATCH_UP), out)
    assert_matches_sql(
        read_keyed_table(spark, out).drop("action"), live_sql.CURRENT_GOLD, sample_dir
    )


def test_index_has_no_stale_entries(spark, topic, out, run_roughly, sample_dir):
    run_roughly(lambda: start_index_stream(spark, topic, out, CATCH_UP), out)
    entries_df = inspect_entries(load_index(spark, out)).select(
        "category", "text", "checksum"
    )
    assert_matches_sql(entries_df, live_sql.CURRENT_INDEX, sample_dir)


def test_frequent_products_error_is_bounded_beyond_sketch_capacity(spark, topic, out):
    counts = {"early": 250, "rare": 130, "late": 5000}
    first_batch = ["early"] * counts["early"] + ["rare"] * counts["rare"]
    first_batch += [f"a{n}" for n in range(20_000)]
    second_batch = [f"b{n}" for n in range(20_000)] + ["late"] * counts["late"]
    for products in (first_batch, second_batch):
        topic.publish(
            make_messages_df(
                spark, [make_sale(product_id=product) for product in products]
            )
        )
        totals.start_frequent_products_stream(
            spark, topic, out, CATCH_UP
        ).awaitTermination()
        delete_last_commit(out)

    total_rows = len(first_batch) + len(second_batch)
    results = read_keyed_table(spark, out).collect()
    assert {row.product_id for row in results} == {"early", "late"}
    for row in results:
        assert row.total_rows == total_rows
        assert abs(row.estimate - counts[row.product_id]) <= total_rows / 1000


def test_late_event_merges_two_sessions(spark, topic, out):
    def make_messages_at(*event_times):
        return make_messages_df(
            spark, [make_sale(timestamp=f"2024-03-01T{t}") for t in event_times]
        )

    for messages_df in (
        make_messages_at("10:00:00", "11:00:00", "11:30:01"),
        make_messages_at("10:30:00", "09:59:00"),
    ):
        topic.publish(messages_df)
        start_sessions_stream(spark, topic, out, CATCH_UP).awaitTermination()
    isolated_event_time = datetime(2024, 3, 1, 11, 30, 1)
    assert_same_rows(
        read_sessions(spark, out),
        [
            ("ann", datetime(2024, 3, 1, 9, 59), datetime(2024, 3, 1, 11), 4, 40.0),
            ("ann", isolated_event_time, isolated_event_time, 1, 10.0),
        ],
    )


def test_batch_reads_only_nearby_sessions_even_with_late_events(spark, topic, out):
    def process_batch(*event_times):
        topic.publish(
            make_messages_df(
                spark, [make_sale(timestamp=f"2024-{t}:00") for t in event_times]
            )
        )
        start_sessions_stream(spark, topic, out, CATCH_UP).awaitTermination()

    process_batch("03-15T10:00")
    out_of_range_files = {
        file: file.read_bytes() for file in Path(out).glob("v*/*.parquet")
    }
    process_batch("03-01T23:50", "03-02T00:40")
    # Zero the Parquet data pages but keep the footer, so any batch that reads these rows fails.
    for file, content in out_of_range_files.items():
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4].ljust(footer_offset, b"\0") + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    process_batch("03-31T09:00", "03-02T00:15")
    for file, content in out_of_range_files.items():
        file.write_bytes(content)
    sessions_df = read_sessions(spark, out).select(day("session_start"), "n_rows")
    assert_same_rows(sessions_df, [(1, 3), (15, 1), (31, 1)])


def test_deduplicates_on_parsed_values_not_raw_json(spark, topic, out):
    reformatted_duplicate = dict(reversed(make_sale(price=-0.0, extra=1).items()))
    topic.publish(
        make_messages_df(
            spark,
            [
                make_sale(price=0),
                reformatted_duplicate,
                make_sale(price=0, category="Books"),
            ],
        )
    )
    ingest_deduplicated(spark, topic, out, CATCH_UP).awaitTermination()
    assert_same_rows(
        read_table(spark, out).select("category"), [("books",), ("Books",)]
    )
    assert "RocksDB" in Path(get_checkpoint_path(out), "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_skips_backlog_only_on_first_start(spark, topic, out):
    for user_id in ("backlog", "later", "while down"):
        topic.publish(make_messages_df(spark, [make_sale(user_id=user_id)]))
        ingest(spark, topic, out, RunConfig(available_now=True)).awaitTermination()
    assert_same_rows(
        read_bronze(spark, out).select("user_id"), [("later",), ("while down",)]
    )


def test_plan_omits_backlog_files_and_late_file_is_ingested(spark, topic, out):
    def publish_backdated(user_id, age_seconds):
        existing_files = set(Path(topic.path).glob("*.parquet"))
        topic.publish(make_messages_df(spark, [make_sale(user_id=user_id)]))
        for file in set(Path(topic.path).glob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - age_seconds,) * 2)

    publish_backdated("ancient", age_seconds=3 * 86_400)
    publish_backdated("recent", age_seconds=0)
    ingest(spark, topic, out, RunConfig(available_now=True)).awaitTermination()
    publish_backdated("slow", age_seconds=600)
    ingest(spark, topic, out, RunConfig(available_now=True)).awaitTermination()
    assert_same_rows(read_bronze(spark, out).select("user_id"), [("slow",)])
    assert "part-" not in get_physical_plan(
        topic.stream(spark, get_checkpoint_path(out), "latest")
    )


def test_live_stream_runs_until_stopped(spark, topic, out):
    topic.publish(make_messages_df(spark, [make_sale(user_id="backlog")]))
    query = ingest(spark, topic, out)
    try:
        for _ in range(2):
            topic.publish(make_messages_df(spark, [make_sale()]))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        read_bronze(spark, out), make_bronze_df(spark, [make_sale(), make_sale()])
    )


def test_for_each_batch_passes_query_id_and_batch_id(spark, topic, out):
    load_ids = []
    topic = replace(topic, files_per_batch=1)
    for _ in range(2):
        topic.publish(make_messages_df(spark, [make_sale()]))
    messages_df = topic.stream(spark, get_checkpoint_path(out), "earliest")
    query = for_each_batch(
        messages_df, lambda _, load_id: load_ids.append(load_id), out, CATCH_UP
    )
    query.awaitTermination()
    assert load_ids == [(query.id, 0), (query.id, 1)]


def test_compaction_preserves_rows_after_deleting_retired_files(
    spark, topic, out, configure
):
    configure("spark.sql.streaming.fileSink.log.compactInterval", 3)
    expected_rows = [tuple(make_sale(user_id="before the stream").values())]
    append_table(table(spark, expected_rows, TRANSACTION_SCHEMA), out)
    for _ in range(2):
        for _ in range(2):
            topic.publish(
                make_messages_df(spark, [make_sale(), b"not json"]).coalesce(1)
            )
            ingest(spark, topic, out, CATCH_UP).awaitTermination()
            expected_rows += [tuple(make_sale().values()), (None,) * 6]
        assert_same_rows(read_bronze(spark, out), expected_rows)
        for retired_path in compact_bronze(spark, out):
            (shutil.rmtree if os.path.isdir(retired_path) else os.remove)(retired_path)
        assert len(read_bronze(spark, out).inputFiles()) == 1
        assert_same_rows(read_bronze(spark, out), expected_rows)
    assert compact_bronze(spark, out) == []
    _, *compaction_records = sorted(Path(out, "_ledger", "_versions").glob("*.json"))
    assert len({record.stat().st_size for record in compaction_records}) == 1
    with pytest.raises(ValueError, match="belongs to a stream"):
        append_table(make_bronze_df(spark, [make_sale()]), out)


def test_stream_rejects_batch_built_silver_table(spark, topic, out):
    append_table(to_silver(make_bronze_df(spark, [make_sale()])), out, ["date"])
    with pytest.raises(ValueError, match="built by a batch job"):
        ingest_silver(spark, topic, out, f"{out}-quarantine", CATCH_UP)


def test_kafka_stream_starts_at_latest_offsets_with_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = table(spark, [], kafka_schema)
    topic = KafkaTopic("broker:9092", options={"maxOffsetsPerTrigger": "10"})
    messages_df = topic.stream(mock_spark, "unused", RunConfig().start)
    assert messages_df.dtypes == make_messages_df(spark, []).dtypes
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }


def test_kafka_publish_writes_values_without_keys():
    mock_df = MagicMock()
    KafkaTopic("broker:9092").publish(mock_df)
    mock_df.select.assert_called_once_with("value")
    assert mock_df.select().write.save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "transactions",
    }
