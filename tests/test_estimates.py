"""Tests for sketches and trained models, checked against exact results and held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, length, lit

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    connect_duckdb,
    make_messages_df,
    make_sale,
)
from tillhouse.operators.categories import fit_category_model, predict_categories
from tillhouse.operators.cleaning import to_silver
from tillhouse.operators.forecast import forecast_sales
from tillhouse.operators.messages import decode
from tillhouse.operators.recommendations import recommend
from tillhouse.operators.sketches import buyer_sketches, estimate_buyers
from tillhouse.queries import estimates
from tillhouse.queries.common_sql import (
    TOPIC_SILVER,
    DECODED,
    KNOWN_CATEGORIES_SQL,
    SILVER,
)
from tillhouse.schemas import KNOWN_CATEGORIES, POSITION_COLUMNS


@pytest.fixture(scope="module")
def exact(sample_dir):
    with connect_duckdb(sample_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_buyer_estimates_are_within_five_percent(spark, sample_dir, exact):
    expected = exact(f"""
        SELECT if(grouping(date) = 0, 'day', 'all'), category, date,
               count(*), count(DISTINCT user_id)
        FROM {SILVER} GROUP BY category, ROLLUP (date)""")
    rows = estimates.approx_buyers(spark, sample_dir).collect()
    estimated = {row[:4]: row.buyers for row in rows}
    assert len(estimated) == len(expected)
    for row in expected:
        assert estimated[row[:4]] == pytest.approx(row[4], rel=0.05, abs=2)


def test_buyer_sketches_have_bounded_size_and_count_empty_user_id(spark):
    day = date_from_unix_date((col("id") % 2).cast("int")).alias("date")
    user = floor(col("id") / 2).cast("string").alias("user_id")
    purchases = spark.range(400_000).select(lit("many").alias("category"), day, user)
    sketches = buyer_sketches(
        purchases.union(spark.range(1).select(lit("one"), day, lit("")))
    )
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 2**15 + 100
    all_time = (
        estimate_buyers(sketches)
        .filter(col("scope") == "all")
        .select("category", "buyers")
    )
    assert dict(all_time.collect()) == {
        "many": pytest.approx(200_000, rel=0.03),
        "one": 1,
    }


def test_quantiles_are_observed_revenues_within_half_percent_rank_error(
    spark, sample_dir, exact
):
    revenues = dict(
        exact(f"SELECT category, list(price * quantity) FROM {SILVER} GROUP BY ALL")
    )
    rows = estimates.approx_revenue_quantiles(spark, sample_dir).collect()
    assert sorted(row.percent for row in rows) == sorted(
        [25, 50, 75, 95, 99] * len(revenues)
    )
    for row in rows:
        category_revenues = np.array(revenues[row.category])
        assert row.n_rows == len(category_revenues) and row.revenue in category_revenues
        assert 100 * (category_revenues < row.revenue).mean() <= row.percent + 0.5
        assert 100 * (category_revenues <= row.revenue).mean() >= row.percent - 0.5


def test_frequent_products_are_found_with_bounded_count_error(spark, sample_dir, exact):
    counts = dict(
        exact(f"SELECT product_id, count(*) FROM {TOPIC_SILVER} GROUP BY ALL")
    )
    total = sum(counts.values())
    rows = estimates.approx_frequent_products(spark, sample_dir).collect()
    frequent = {product for product, count in counts.items() if count >= 0.005 * total}
    assert frequent and frequent <= {row.product_id for row in rows}
    for row in rows:
        assert row.total_rows == total and counts[row.product_id] >= 0.003 * total
        assert abs(row.estimate - counts[row.product_id]) <= 0.001 * total


def test_predicted_categories_match_held_out_messages(spark, sample_dir, exact):
    rows = estimates.category_recovery(spark, sample_dir).collect()
    labels = exact(f"""
        SELECT partition_id, msg_offset, if(lower(category) IN {KNOWN_CATEGORIES_SQL}, lower(category), NULL)
        FROM {DECODED} WHERE product_id IS NOT NULL""")
    assert_same_rows([(*row[:2], row.actual) for row in rows], labels)
    assert {row.predicted for row in rows} <= set(KNOWN_CATEGORIES)
    assert np.mean([row.predicted == row.actual for row in rows if row.actual]) >= 0.97


@pytest.mark.parametrize(
    ("filed", "expected"),
    [
        (
            [
                ("a", "Sports"),
                ("a", "clothing"),
                ("a", "toys"),
                (None, "home"),
                ("b", "HOME"),
            ],
            ["clothing", "home"],
        ),
        ([], ["books", "books"]),
    ],
    ids=["ties and unseen products", "no history"],
)
def test_category_prediction_handles_ties_and_cold_start(spark, filed, expected):
    history = make_bronze_df(
        spark,
        [
            make_sale(product_id=product, category=category)
            for product, category in filed
        ],
    )
    messages = make_messages_df(
        spark, [make_sale(product_id=product) for product in ("a", "unseen", None)]
    )
    predicted = predict_categories(
        decode(messages, keep=POSITION_COLUMNS), fit_category_model(history)
    )
    assert_same_rows(predicted.select("msg_offset", "predicted"), enumerate(expected))


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_dir, exact
):
    purchased, held_out = (
        set(exact(f"SELECT user_id, product_id FROM {source} WHERE quantity > 0"))
        for source in (SILVER, TOPIC_SILVER)
    )
    buyers = {user for user, _ in purchased}
    n_buyers = Counter(product for _, product in purchased)
    candidates = sorted(n_buyers, key=lambda product: (-n_buyers[product], product))[
        20:
    ]
    eligible_by_user = {
        user: [
            (user, product)
            for product in candidates
            if (user, product) not in purchased
        ]
        for user in buyers
    }

    rows = estimates.product_recommendations(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(user, n + 1) for user in buyers for n in range(5)]
    )
    assert len({(row.user_id, row.product_id) for row in rows}) == len(rows)
    for user, _, product, bought_later in rows:
        assert (user, product) in eligible_by_user[user]
        assert bought_later == ((user, product) in held_out)
    baseline_hits = sum(
        pair in held_out for pairs in eligible_by_user.values() for pair in pairs[:5]
    )
    assert sum(row.bought_later for row in rows) >= 2 * baseline_hits >= 100


def test_recommends_remaining_products_when_fewer_than_k_are_eligible(spark):
    baskets = {"all": "xabc", "most": "xab", "obvious only": "x"}
    purchases = [
        make_sale(user_id=user, product_id=product)
        for user, basket in baskets.items()
        for product in basket
    ]
    assert_same_rows(
        recommend(make_bronze_df(spark, purchases), k=2, n_obvious=1),
        [("most", 1, "c"), ("obvious only", 1, "a"), ("obvious only", 2, "b")],
    )


def test_skewed_buyer_is_split_and_still_gets_k_recommendations(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    purchases = spark.range(25_003).selectExpr(
        "if(id < 25000, 'guest', 'ann') AS user_id",
        "format_string('p%05d', id) AS product_id",
        "'2024-03-01' AS timestamp",
    )
    guest_recommendations = recommend(purchases, k=2).filter(col("user_id") == "guest")
    assert_same_rows(
        guest_recommendations, [("guest", 1, "p25000"), ("guest", 2, "p25001")]
    )


def test_recommendations_are_independent_of_skewed_buyer_partitioning(spark, configure):
    purchases = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'guest', string(id % 200)) AS user_id",
        "string(id % 10 * 100 + pmod(xxhash64(id), 100)) AS product_id",
    )
    expected = recommend(purchases).collect()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(recommend(purchases.repartition(7), task_rows=3), expected)


def test_long_histories_are_not_exploded_into_candidate_rows(spark):
    def count_exploded_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return count_exploded_rows(node.plan())
        n_rows = (
            node.longMetric("numOutputRows").value()
            if node.nodeName() == "Generate"
            else 0
        )
        children = node.children()
        return n_rows + sum(
            count_exploded_rows(children.apply(n)) for n in range(children.size())
        )

    purchases = spark.range(4000).selectExpr(
        "string(id % 20) user_id", "string(id % 999) product_id"
    )
    recommendations = recommend(purchases)
    assert len(recommendations.collect()) == 5 * 20
    final_plan = recommendations._jdf.queryExecution().executedPlan().executedPlan()
    assert 0 < count_exploded_rows(final_plan) < 1000


def test_forecast_matches_least_squares_with_partial_weeks(spark):
    start_date = date(2024, 2, 7)
    sales = np.random.default_rng(0).integers(0, 4, size=24) * 12.5
    rows = [
        make_sale(price=float(amount), timestamp=str(start_date + timedelta(day)))
        for day, amount in enumerate([*sales, 999.0])
        if amount
    ]
    design_matrix = np.c_[np.arange(33), np.eye(7)[np.arange(33) % 7]]
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:24], sales)[0]
    assert_same_rows(
        forecast_sales(
            to_silver(make_bronze_df(spark, rows)),
            start_date,
            start_date + timedelta(23),
            horizon=9,
        ),
        [
            ("books", start_date + timedelta(day), float(fitted[day]))
            for day in range(24, 33)
        ],
    )
