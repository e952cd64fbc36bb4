"""Tests for the batch jobs from the bronze layer through to the index."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, udf

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_messages_df,
    make_sale,
    table,
)
from tillhouse.operators.cleaning import to_silver
from tillhouse.plans import incremental
from tillhouse.plans import layers as jobs
from tillhouse.plans.audits import LayerMismatch, reconcile
from tillhouse.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.keyed import LoadId, read_keyed_table
from tillhouse.sources.tables import (
    append_table,
    overwrite_table,
    read_table,
    list_retired_versions,
)
from tillhouse.sources.topics import FolderTopic

DIRTY_SALES = [
    make_sale(category="Books", quantity=2),
    make_sale(category="Books", quantity=2),
    make_sale(category="BOOKS", price=5.5, timestamp="bad"),
    make_sale(category="home", price=20.0, quantity=-1),
    make_sale(category="home", price=math.nan),
    make_sale(category=None),
    make_sale(category="sports", timestamp=None),
]


@pytest.fixture
def layers(folder):
    return jobs.Layers.under(folder)


def make_sales_for_days(*days):
    return [make_sale(timestamp=f"2024-03-{day:02d}T10:00:00") for day in days]


def list_partition_files(silver_path, day):
    return sorted(Path(f"{silver_path}/date=2024-03-{day:02d}").glob("*.parquet"))


def count_rows_per_day(spark, silver_path):
    counts = (
        read_table(spark, silver_path, SILVER_SCHEMA).groupBy("date").count().collect()
    )
    return {day and day.day: count for day, count in counts}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_refresh_includes_duplicates_returns_and_undated_rows(
    spark, folder, table_format
):
    layers = jobs.Layers.under(folder, table_format=table_format)
    overwrite_table(
        make_bronze_df(spark, DIRTY_SALES), layers.bronze, table_format=table_format
    )
    assert_same_rows(
        jobs.refresh(spark, layers).entries.select("text"),
        [
            ("Total sales for category books is 45.50",),
            ("Total sales for category home is -20.00",),
        ],
    )


def test_rebuild_replaces_all_data_even_in_dynamic_overwrite_mode(
    spark, layers, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for sales in (DIRTY_SALES, []):
        overwrite_table(make_bronze_df(spark, sales), layers.bronze)
        index = jobs.refresh(spark, layers)
    assert count_rows_per_day(spark, layers.silver) == {}
    assert read_table(spark, layers.gold).isEmpty() and index.entries.isEmpty()


def test_failed_rebuild_keeps_old_rows_and_removes_staging_dir(spark, layers, folder):
    overwrite_table(make_bronze_df(spark, make_sales_for_days(1, 2)), layers.bronze)
    jobs.rebuild_tables(spark, layers)
    overwrite_table(make_bronze_df(spark, make_sales_for_days(2, 2, 3)), layers.bronze)
    old_files = list_partition_files(layers.silver, 1)

    def fail_during_write(day):
        raise OSError(f"old table in place: {all(map(Path.exists, old_files))}")

    with pytest.raises(Exception, match="old table in place: True"):
        jobs.rebuild_tables(
            spark,
            layers,
            udf(fail_during_write, "boolean").asNondeterministic()("date"),
        )
    assert count_rows_per_day(spark, layers.silver) == {1: 1, 2: 1}
    with pytest.raises(Exception, match="failed the table's check"):
        jobs.rebuild_tables(spark, layers, gold_check=col("total_sales") < 25)
    assert count_rows_per_day(spark, layers.silver) == {2: 2, 3: 1}
    assert_same_rows(read_table(spark, layers.gold), [("books", 20.0)])
    assert list(Path(folder).glob(".*.draft-*")) == []
    [retired_path] = list_retired_versions(spark, layers.silver)
    assert count_rows_per_day(spark, retired_path) == {1: 1, 2: 1}


def test_next_write_completes_interrupted_table_swap(spark, layers, monkeypatch):
    overwrite_table(spark.range(1), layers.gold)
    original_move = files.move

    def failing_move(session, path, new_path):
        if new_path == layers.gold:
            raise OSError("stopped")
        original_move(session, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", failing_move)
        overwrite_table(spark.range(1, 2), layers.gold)
    append_table(spark.range(2, 3), layers.gold)
    assert_same_rows(read_table(spark, layers.gold), [(1,), (2,)])


def test_load_id_depends_on_message_offsets(spark):
    load_ids = [
        incremental.identify_load(make_messages_df(spark, [make_sale()], offset))
        for offset in (0, 0, 1)
    ]
    assert load_ids[0] == load_ids[1] != load_ids[2]


def test_overlapping_layer_paths_are_rejected(folder):
    with pytest.raises(ValueError, match="destroy"):
        jobs.Layers.under(folder, bronze=f"{folder}/silver/raw")


def test_overlapping_loads_deduplicate_messages_and_preserve_other_partitions(
    spark, layers
):
    overwrite_table(
        to_silver(make_bronze_df(spark, make_sales_for_days(1, 2))),
        layers.silver,
        ["date"],
    )
    original_files = list_partition_files(layers.silver, 1)
    payloads = [
        *make_sales_for_days(2, 2, 3),
        make_sale(timestamp="bad"),
        b"not json",
        *make_sales_for_days(3),
    ]
    for start, end in [(0, 2), (0, 5), (0, 5), (3, 6), (6, 6)]:
        incremental.load_silver(
            make_messages_df(spark, payloads[start:end], start), layers.silver
        )
    assert count_rows_per_day(spark, layers.silver) == {1: 1, 2: 3, 3: 2, None: 1}
    assert list_partition_files(layers.silver, 1) == original_files


def test_load_rejects_messages_without_offsets(spark, layers, folder):
    topic = FolderTopic(f"{folder}/topic")
    topic.publish(make_messages_df(spark, [make_sale()]))
    with pytest.raises(ValueError, match="without a position"):
        incremental.load_silver(topic.read(spark), layers.silver)


def test_backfill_overwrites_only_its_date_range(spark, layers):
    initial_sales = [*make_sales_for_days(1, 2, 3, 5), make_sale(timestamp="bad")]
    overwrite_table(
        to_silver(make_bronze_df(spark, initial_sales)), layers.silver, ["date"]
    )
    original_files = list_partition_files(layers.silver, 1)
    bronze_df = make_bronze_df(
        spark, [*make_sales_for_days(1, 1, 2, 2, 4, 6), make_sale(timestamp="worse")]
    )
    for _ in range(2):
        incremental.backfill_silver(
            bronze_df, layers.silver, date(2024, 3, 2), date(2024, 3, 4)
        )
        assert count_rows_per_day(spark, layers.silver) == {
            1: 1,
            2: 2,
            4: 1,
            5: 1,
            None: 1,
        }
    assert list_partition_files(layers.silver, 1) == original_files


def test_merge_is_idempotent_per_load(spark, layers):
    def make_silver_df(**quantities):
        sales = [
            make_sale(product_id=product_id, quantity=quantity)
            for product_id, quantity in quantities.items()
        ]
        return to_silver(make_bronze_df(spark, sales))

    incremental.build_totals(
        make_silver_df(kept=1, free=1), layers.gold, ["product_id"]
    )
    monday = (make_silver_df(free=0, new=2), LoadId("monday"))
    tuesday = (make_silver_df(newer=3), LoadId("tuesday"))
    for silver_df, load_id in (monday, tuesday, monday):
        incremental.merge_totals(silver_df, layers.gold, ["product_id"], load_id)
    assert_same_rows(
        read_keyed_table(spark, layers.gold),
        [
            ("kept", 1, 10.0, "unchanged"),
            ("free", 2, 10.0, "updated"),
            ("new", 1, 20.0, "inserted"),
            ("newer", 1, 30.0, "inserted"),
        ],
    )


def test_merge_accumulates_totals_for_null_key(spark, layers):
    undated_df = to_silver(make_bronze_df(spark, [make_sale(timestamp="bad")]))
    for batch_id in range(2):
        incremental.merge_totals(
            undated_df, layers.gold, ["date"], LoadId("feed", batch_id)
        )
    assert_same_rows(read_keyed_table(spark, layers.gold), [(None, 2, 20.0, "updated")])


def test_reconciliation_raises_on_sales_or_row_count_mismatch(spark, layers, folder):
    topic = FolderTopic(f"{folder}/topic")
    topic.publish(make_messages_df(spark, DIRTY_SALES))
    overwrite_table(make_bronze_df(spark, DIRTY_SALES), layers.bronze)
    jobs.refresh(spark, layers)
    assert reconcile(spark, topic, layers).count() == 5

    overwrite_table(
        table(spark, [("books", 45.5), ("home", -20.01)], GOLD_SCHEMA), layers.gold
    )
    with pytest.raises(LayerMismatch, match="sales differ"):
        reconcile(spark, topic, layers)
    append_table(make_bronze_df(spark, [make_sale()]), layers.bronze)
    with pytest.raises(LayerMismatch, match="row counts differ"):
        reconcile(spark, topic, layers)
