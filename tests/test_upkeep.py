"""Tests for backfilling skipped messages and erasing inactive buyers."""

import math
from datetime import date

import pytest

from tests.support import assert_same_rows, make_bronze_df, make_messages_df, make_sale
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.messages import decode
from tillhouse.plans import upkeep
from tillhouse.plans.layers import Layers, refresh
from tillhouse.schemas import SILVER_SCHEMA
from tillhouse.sources.bronze import read_bronze
from tillhouse.sources.indexes import get_index_version, load_index
from tillhouse.sources.tables import append_table, read_table
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.ingest import ingest
from tillhouse.streaming.runs import CATCH_UP, RunConfig

CUT_OFF = date(2024, 2, 1)
JANUARY = "2024-01-31T23:59:59"


def test_catch_up_backfills_skipped_messages_exactly_once(spark, folder):
    topic = FolderTopic(f"{folder}/topic")
    bronze_path = f"{folder}/bronze"
    duplicates = [make_sale(), make_sale(price=math.nan), b"not json"]
    for payloads in [
        *duplicates,
        *duplicates,
        make_sale(user_id="only early"),
    ], duplicates:
        topic.publish(make_messages_df(spark, payloads))
        ingest(
            spark, topic, bronze_path, RunConfig(available_now=True)
        ).awaitTermination()
    added_df = upkeep.catch_up_bronze(spark, topic, bronze_path)
    assert sorted(row.n_added for row in added_df.collect()) == [1, 2, 2, 2]

    topic.publish(make_messages_df(spark, [make_sale(user_id="later")]))
    ingest(spark, topic, bronze_path, RunConfig(available_now=True)).awaitTermination()
    assert upkeep.catch_up_bronze(spark, topic, bronze_path).isEmpty()
    assert_same_rows(read_bronze(spark, bronze_path), decode(topic.read(spark)))


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_interrupted_erasure_completes_on_retry(spark, folder, monkeypatch, streamed):
    layers = Layers.under(folder, table_format="orc")
    topic = FolderTopic(f"{folder}/topic")
    retained_sales = [
        make_sale(timestamp=JANUARY),
        make_sale(timestamp="2024-02-01", price=None),
    ]
    retained_sales += [
        make_sale(user_id=None, timestamp=JANUARY),
        make_sale(user_id="undated", timestamp="?"),
    ]
    inactive_buyer_sales = [
        make_sale(user_id="", category="toys", timestamp=ts)
        for ts in (JANUARY, "?", None)
    ]
    append_table(
        make_bronze_df(spark, retained_sales + inactive_buyer_sales),
        layers.bronze,
        table_format="orc",
    )
    if streamed:
        topic.publish(make_messages_df(spark, inactive_buyer_sales))
        ingest(
            spark, topic, layers.bronze, CATCH_UP, table_format="orc"
        ).awaitTermination()
    refresh(spark, layers)
    old_files = read_bronze(spark, layers.bronze, table_format="orc").inputFiles()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(upkeep, "rebuild_index", None)
        upkeep.erase_inactive_buyers(spark, layers, CUT_OFF)
    retired_paths = upkeep.erase_inactive_buyers(spark, layers, CUT_OFF)

    expected_df = make_bronze_df(spark, retained_sales)
    assert_same_rows(read_bronze(spark, layers.bronze, table_format="orc"), expected_df)
    assert_same_rows(
        read_table(spark, layers.silver, SILVER_SCHEMA, "orc"), to_silver(expected_df)
    )
    assert_same_rows(
        load_index(spark, layers.index).entries.select("category"), [("books",)]
    )
    retired_bronze_paths = [path for path in retired_paths if "/.silver." not in path]
    assert (
        len(retired_bronze_paths)
        == (len(old_files) if streamed else 1)
        < len(retired_paths)
    )
    version = get_index_version(spark, layers.index)
    assert upkeep.erase_inactive_buyers(spark, layers, CUT_OFF) == retired_paths
    assert get_index_version(spark, layers.index) == version
