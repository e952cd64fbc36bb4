"""Tests for the optimizations that keep jobs efficient on large and skewed data."""

import random
import statistics
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_messages_df,
    get_physical_plan,
    make_sale,
    table,
)
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.components import connected_components
from tillhouse.operators.messages import decode
from tillhouse.operators.quality import find_price_outliers
from tillhouse.operators.sales import rank_best_sellers, total_sales
from tillhouse.operators.skew import lookup_join, with_running_total
from tillhouse.plans.layers import rebuild_silver
from tillhouse.queries.inputs import Inputs
from tillhouse.sources.tables import overwrite_table, read_table
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.ingest import ingest_silver
from tillhouse.streaming.runs import CATCH_UP, await_all


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate cluster-scale plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_gold_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, folder
):
    overwrite_table(to_silver(make_bronze_df(spark, [make_sale()])), folder, ["date"])
    plan = get_physical_plan(total_sales(read_table(spark, folder)))
    assert "ReadSchema: struct<category:string,price:double,quantity:int>" in plan
    assert "partial_sum" in plan and plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_write_splits_only_skewed_date_partitions_across_tasks(
    spark, folder, configure, streamed
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    days = ["2024-03-02" if n % 500 == 0 else "2024-03-01" for n in range(8000)]
    sales = [make_sale(user_id=str(n), timestamp=day) for n, day in enumerate(days)]
    topic = FolderTopic(f"{folder}/topic")
    silver_path = f"{folder}/silver"
    topic.publish(make_messages_df(spark, sales).repartition(4))
    if streamed:
        await_all(
            ingest_silver(spark, topic, silver_path, f"{folder}/quarantine", CATCH_UP)
        )
    else:
        overwrite_table(to_silver(decode(topic.read(spark))), silver_path, ["date"])
    file_counts = Counter(
        file.parent.name for file in Path(silver_path).glob("date=*/*.parquet")
    )
    assert file_counts["date=2024-03-01"] > 1 and file_counts["date=2024-03-02"] == 1


def test_cleaning_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(Inputs(spark, sample_dir).silver())
    assert (
        "IsNotNull(user_id)" in plan and "Exchange" not in plan and "Python" not in plan
    )


def test_payload_is_parsed_once_regardless_of_downstream_filters(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    for df in (to_silver(decode(inputs.messages())), inputs.questions()):
        plan = get_physical_plan(df)
        assert plan.count('concat({"sent') == 1 and "Python" not in plan


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        rank_best_sellers(Inputs(spark, sample_dir).silver())
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, configure, hot_key
):
    configure("spark.sql.shuffle.partitions", 32)
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(900).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(skewed_df, lookup_df, "key", spread_by=["id"], how="left")
    rows = joined_df.select("key", "id", "name", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in rows], skewed_df.join(lookup_df, "key", "left")
    )
    partition_ids = [row[3] for row in rows]
    assert partition_ids.count(statistics.mode(partition_ids)) < 0.15 * len(rows)


def test_running_total_accumulates_across_partitions(spark, as_if_large):
    df = spark.range(1000).withColumn("group", (col("id") >= 900).cast("int"))
    totals_df = with_running_total(df, ["group"], [desc("id")], col("id"))
    ranges = range(900), range(900, 1000)
    expected = [(n, sum(range(n, ids.stop)), sum(ids)) for ids in ranges for n in ids]
    assert_same_rows(totals_df.select("id", "running", "overall"), expected)


def test_median_is_exact_when_product_spans_partitions(spark, as_if_large):
    rng = random.Random(2)
    prices = {
        "hot": [rng.uniform(90, 110) for _ in range(999)] + [0.0],
        "odd": [5.0, 5.0, 41.0],
        "on the edge": [1.0, 8.0, 8.0, 64.0],
        "not positive": [-5.0, 5.0],
    }
    sales = [
        make_sale(product_id=product_id, price=price)
        for product_id, values in prices.items()
        for price in values
    ]
    assert_same_rows(
        find_price_outliers(make_bronze_df(spark, sales)),
        [
            ("hot", 0.0, statistics.median(prices["hot"]), 1, 0.0),
            ("odd", 41.0, 5.0, 1, 41.0),
        ],
    )


def test_connected_components_merge_across_partitions(spark, as_if_large):
    chain = random.Random(3).sample(range(-50, 150), 200)
    star = range(1000, 1100)
    edges = [*zip(chain, chain[1:]), *((1050, leaf) for leaf in star), (7000, 7000)]
    roots_df = connected_components(table(spark, edges, "one long, other long"))
    expected = [
        (node, min(ids)) for ids in (chain, star) for node in ids if node != min(ids)
    ]
    assert_same_rows(roots_df, expected)
