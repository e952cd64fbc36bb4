"""Recommend products by clustering buyers with label propagation over all purchases.

Each product starts in its own group. Buyers are then assigned to the group they buy from most, and
products to the group that most of their buyers are in; see Raghavan et al., "Near linear time
algorithm to detect community structures in large-scale networks" (2007). Each step processes one
row per buyer-product pair and never generates product-product pairs. Within this module, a product
is identified by `place`, its popularity rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from tillhouse.operators.cleaning import filter_complete_rows
from tillhouse.operators.skew import lookup_join, with_running_total, top_k
from tillhouse.sources.scratch import materialize

# Votes per buyer, split across their products. Integer votes make sums order-independent.
_VOTE_SCALE = 10**6
# Ranks popularity fallback candidates after all candidates from the buyer's group.
_FALLBACK_POSITION_OFFSET = 2**62
_CANDIDATES_PER_TASK = 250_000


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Return the complete rows with a positive quantity."""
    return filter_complete_rows(transactions).filter(col("quantity") > 0)


def recommend(
    purchases: DataFrame,
    k: int = 5,
    n_obvious: int = 20,
    n_iterations: int = 1,
    task_rows: int = 10_000,
) -> DataFrame:
    """Return (user_id, rank, product_id) for the top `k` products each buyer hasn't purchased.

    The `n_obvious` products with the most buyers are excluded. The rest are ranked by their votes
    in the buyer's group, falling back to popularity to fill each list. A higher `n_iterations`
    gives fewer and slightly better groups. Candidate lists for high-volume buyers are processed in
    chunks of `task_rows`, which does not affect the result.
    """
    interactions = materialize(
        purchases.groupBy("user_id", "product_id").agg(count("*").alias("times"))
    )
    candidates = materialize(_rank_by_popularity(interactions, n_obvious))
    buyers = materialize(
        interactions.groupBy("user_id").agg(count("*").alias("n_owned"))
    )
    owned = lookup_join(
        interactions, candidates, "product_id", spread_by=["user_id"]
    ).drop("product_id")
    votes = ceil(_VOTE_SCALE / col("n_owned"))
    owned = materialize(
        lookup_join(owned, buyers, "user_id", ["place"]).withColumn("votes", votes)
    )

    buyer_groups = _cluster_buyers(owned, n_iterations)
    group_votes = materialize(
        lookup_join(owned, buyer_groups, "user_id", spread_by=["place"])
    )
    # Avoid a broadcast join: the rankings are far larger in memory than on disk.
    rankings = materialize(_rank_group_products(group_votes)).hint("merge")
    members = buyers.join(buyer_groups, "user_id", "left")
    group_positions = _with_unowned_positions(
        members, group_votes.join(rankings, ["group", "place"]), k, task_rows
    )
    fallback = _with_unowned_positions(
        buyers, owned.withColumnRenamed("place", "position"), k, task_rows
    )
    group_candidates = group_positions.join(rankings, ["group", "position"])
    # Repartition explicitly: Spark sizes tasks by input bytes, before buyers explode into candidates.
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    buyer_candidates = (
        group_candidates.select("user_id", "place", col("position").alias("order"))
        .union(
            fallback.select(
                "user_id", "position", col("position") + _FALLBACK_POSITION_OFFSET
            )
        )
        .repartition(
            max(parallelism, 2 * k * buyers.count() // _CANDIDATES_PER_TASK), "user_id"
        )
        .groupBy("user_id", "place")
        .agg(F.min("order").alias("order"))
    )
    top_candidates = top_k(buyer_candidates, ["user_id"], ["order"], k)
    return lookup_join(top_candidates, candidates, "place", ["user_id"]).select(
        "user_id", "rank", "product_id"
    )


def mark_bought_later(recommendations: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add a `bought_later` flag that is true if the buyer-product pair appears in `purchases`."""
    join_keys = ["user_id", "product_id"]
    purchased_pairs = purchases.select(
        *join_keys, lit(True).alias("bought_later")
    ).distinct()
    flagged = recommendations.join(purchased_pairs, join_keys, "left").fillna(
        {"bought_later": False}
    )
    return flagged.select(*recommendations.columns, "bought_later")


def _rank_by_popularity(interactions: DataFrame, n_obvious: int) -> DataFrame:
    """Rank products by buyer count as a 1-based `place`, excluding the top `n_obvious`."""
    buyer_counts = interactions.groupBy("product_id").count()
    numbered = with_running_total(
        buyer_counts, [], [desc("count"), "product_id"], lit(1)
    )
    ranked = numbered.select("product_id", (col("running") - n_obvious).alias("place"))
    return ranked.filter(col("place") > 0)


def _cluster_buyers(owned: DataFrame, n_iterations: int) -> DataFrame:
    """Run label propagation and return (user_id, group) for every buyer in `owned`."""
    buyer_groups = _top_group_by_weight(
        owned.withColumn("group", col("place")), "user_id", "times"
    )
    for iteration in range(n_iterations):
        group_votes = lookup_join(owned, buyer_groups, "user_id", spread_by=["place"])
        if iteration == 0:
            # Ignore self-votes, or repeat buyers would keep most products in singleton groups.
            group_votes = group_votes.withColumn(
                "votes", expr("if(group = place, 0, votes)")
            )
        product_groups = _top_group_by_weight(group_votes, "place", "votes")
        buyer_groups = _top_group_by_weight(
            lookup_join(owned, product_groups, "place", ["user_id"]), "user_id", "times"
        )
    return buyer_groups


def _top_group_by_weight(group_votes: DataFrame, key: str, weight: str) -> DataFrame:
    """Return the `group` with the highest total `weight` per `key`; ties go to the lowest group."""
    totals = group_votes.groupBy(key, "group").agg(F.sum(weight).alias("sum"))
    top_group = min_by("group", struct(-col("sum"), "group"))
    return materialize(totals.groupBy(key).agg(top_group.alias("group")))


def _rank_group_products(group_votes: DataFrame) -> DataFrame:
    """Rank each group's purchased products by descending votes, as (group, position, place)."""
    totals = group_votes.groupBy("group", "place").agg(F.sum("votes").alias("votes"))
    numbered = with_running_total(totals, ["group"], [desc("votes"), "place"], lit(1))
    return numbered.select("group", col("running").alias("position"), "place")


def _with_unowned_positions(
    buyers: DataFrame, owned: DataFrame, k: int, task_rows: int
) -> DataFrame:
    """Add the first `k` values of `position` not in `owned` from each chunk of a buyer's ranking.

    Only the top `n_owned + k` positions are scanned, since at least `k` of them must be unowned.
    """
    max_position = col("n_owned") + k
    start = col("start")
    position = col("position")
    chunks = buyers.withColumn(
        "start", explode(sequence(lit(1), max_position, lit(task_rows)))
    )
    owned_by_chunk = (
        owned.filter(position <= max_position)
        .groupBy("user_id", (position - (position - 1) % task_rows).alias("start"))
        .agg(collect_list(position).alias("taken"))
    )
    chunk_positions = sequence(start, least(start + task_rows - 1, max_position))
    unowned = F.slice(array_except(chunk_positions, coalesce("taken", array())), 1, k)
    joined = chunks.join(owned_by_chunk.hint("merge"), ["user_id", "start"], "left")
    return joined.select(*buyers.columns, explode(unowned).alias("position"))
