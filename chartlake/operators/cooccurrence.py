"""Co-occurrence graph operators for items that share baskets, such as the tags of a video.

All functions take distinct rows of ``basket`` and ``item``. Baskets are never joined to each
other, so the cost of a very frequent item stays linear in its row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.aggregates import sum_or_zero
from chartlake.operators.frames import cached
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

_STEPS_PER_PLAN = 5
# Per-row broadcast overhead, excluding the item string.
_ROW_BYTES = 64


def item_support(memberships: DataFrame) -> DataFrame:
    """Count the baskets containing each item, as ``support``."""
    return memberships.groupBy("item").agg(F.count("*").alias("support"))


def frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose basket count ``together`` is at least ``min_support``.

    Both items of a frequent pair must be frequent themselves, so infrequent items are pruned first.
    """
    frequent_items = item_support(memberships).filter(F.col("support") >= min_support)
    pairs = count_pairs(
        join_on_keys(memberships, frequent_items, ["item"], "left_semi")
    )
    return pairs.filter(F.col("together") >= min_support)


def count_pairs(memberships: DataFrame, tile_size: int = 64) -> DataFrame:
    """Count the baskets containing each pair ``item_a < item_b``, as ``together``.

    Each basket's pair matrix is split into square tiles, which are shuffled before being exploded.
    This distributes large baskets across tasks, explodes identical baskets only once, and limits
    the fan-out of each row to ``tile_size`` squared pairs.
    """
    baskets = (
        memberships.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )
    basket_size = F.size("items")
    step = F.lit(tile_size)
    tiles = (
        baskets.withColumn("row", F.explode(F.sequence(F.lit(1), basket_size, step)))
        .withColumn("column", F.explode(F.sequence("row", basket_size, step)))
        .groupBy(
            F.slice("items", F.col("row"), step).alias("rows"),
            F.slice("items", F.col("column"), step).alias("columns"),
        )
        .agg(F.count("*").alias("baskets"))
    )
    return (
        tiles.withColumn("item_a", F.explode("rows"))
        .withColumn("item_b", F.explode("columns"))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("together"))
    )


def neighbour_counts(memberships: DataFrame) -> DataFrame:
    """Count the distinct other items that co-occur with each item, as ``neighbours``.

    Edges to an item that appears in only one basket cannot be duplicated, so they are counted
    from basket sizes. Only items that appear in multiple baskets need to be paired.
    """
    with_support = join_on_keys(memberships, item_support(memberships), ["item"])
    is_singleton = F.col("support") == 1
    basket_window = Window.partitionBy("basket")
    singleton_edge_count = F.when(
        is_singleton, F.count("*").over(basket_window) - 1
    ).otherwise(F.count_if(is_singleton).over(basket_window))
    shared_edge_counts = count_pairs(with_support.filter(~is_singleton)).select(
        F.explode(F.array("item_a", "item_b")).alias("item"), F.lit(1).alias("links")
    )
    edge_counts = with_support.select(
        "item", singleton_edge_count.alias("links")
    ).union(shared_edge_counts)
    return edge_counts.groupBy("item").agg(F.sum("links").alias("neighbours"))


def pagerank(
    memberships: DataFrame,
    num_iterations: int,
    damping: float,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Compute each non-isolated item's PageRank ``score``, weighting edges by co-occurrence count.

    Edges are never materialised. In each iteration, an item contributes its score divided by its
    weighted degree to each of its baskets, and receives the other items' contributions. This is
    equivalent to iterating over the weighted edges, at a cost linear in the memberships.

    Scores that fit in ``broadcast_bytes`` are broadcast, so the memberships are not shuffled
    between iterations. Above that threshold, every iteration shuffles both sides.
    """
    basket_window = Window.partitionBy("basket")
    other_item_count = F.count("*").over(basket_window) - 1
    with cached(
        memberships.withColumn("partners", other_item_count).filter("partners > 0")
    ) as connected:
        weights = materialize(
            connected.groupBy("item").agg(F.sum("partners").alias("weight"))
        )
        estimated_size = sum_or_zero(F.octet_length("item") + _ROW_BYTES)
        num_items, score_bytes = weights.agg(F.count("*"), estimated_size).first()
        uniform_score = 1 / max(num_items, 1)
        contribution = (F.col("score") / F.col("weight")).alias("paid")
        incoming_score = F.sum("paid").over(basket_window) - F.col("paid")
        score = ((1 - damping) * uniform_score + damping * F.sum("drawn")).alias(
            "score"
        )

        scores = weights.withColumn("score", F.lit(uniform_score))
        for iteration in range(1, num_iterations + 1):
            contributions = scores.select("item", contribution)
            if score_bytes <= broadcast_bytes:
                contributions = F.broadcast(contributions)
            scores = (
                join_on_keys(connected, contributions, ["item"])
                .withColumn("drawn", incoming_score)
                .groupBy("item")
                .agg(F.sum("partners").alias("weight"), score)
            )
            if iteration % _STEPS_PER_PLAN == 0 or iteration == num_iterations:
                scores = materialize(scores)
    return scores.drop("weight")
