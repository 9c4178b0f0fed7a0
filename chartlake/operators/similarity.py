"""Approximate nearest-neighbour search over sets using MinHash locality-sensitive hashing (LSH).

Sets that match on several MinHash values share a bucket. Comparing all pairs in a bucket would be
quadratic in the number of sets containing popular items, so each set is compared only with the
bucket's smallest set, which has the fewest items that can differ. Buckets use several depths
(hashes per band), so deeper buckets still separate similar sets when shallow ones are oversized.
The cost is linear in the number of sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize


def nearest_sets(
    memberships: DataFrame,
    min_size: int,
    num_bands: int = 64,
    depths: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Find each set's approximate nearest neighbour, ignoring sets smaller than ``min_size``.

    Takes distinct rows of ``owner`` and ``item``. Returns ``owner``, ``neighbour`` and their exact
    ``jaccard`` similarity; the last two are null if no match is found. With 64 bands, two sets
    with a similarity of 0.3 share at least one bucket with a probability of 99.7%.
    """
    memberships = materialize(memberships)
    # Assign surrogate IDs so the many bucket rows hold only integers and can use hash aggregation.
    sets = materialize(
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
        .sortWithinPartitions("owner")
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    set_items = join_on_keys(memberships, sets, ["owner"]).drop("owner")
    scored = _compute_similarities(
        _generate_candidate_pairs(
            materialize(_build_lsh_buckets(set_items, num_bands, depths))
        ),
        set_items,
    )
    both_directions = F.array(
        F.struct("set_id", F.col("leader").alias("neighbour_id")),
        F.struct(
            F.col("leader").alias("set_id"), F.col("set_id").alias("neighbour_id")
        ),
    )
    nearest = (
        scored.select(F.inline(both_directions), "jaccard")
        .groupBy("set_id")
        .agg(F.max(F.struct("jaccard", "neighbour_id")).alias("best"))
        .select("set_id", "best.*")
    )
    owner_lookup = sets.select("set_id", "owner").toDF("neighbour_id", "neighbour")
    matches = join_on_keys(nearest, owner_lookup, ["neighbour_id"])
    return sets.join(matches, "set_id", "left").select("owner", "neighbour", "jaccard")


def _build_lsh_buckets(
    set_items: DataFrame, num_bands: int, depths: Sequence[int]
) -> DataFrame:
    minhashes = [
        F.min(F.xxhash64("token", "band", F.lit(seed))) for seed in range(max(depths))
    ]
    bucket_keys = F.array(*(F.xxhash64(*minhashes[:depth]) for depth in depths))
    return (
        set_items.select("set_id", "size", F.xxhash64("item").alias("token"))
        # Co-locate each set's items so its bands are partially aggregated before the next shuffle.
        .hint("rebalance", "set_id")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(bucket_keys.alias("keys"))
        .select("set_id", "size", F.explode("keys").alias("bucket"))
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    # Break size ties with a per-bucket hash so each set is compared with several of the tied sets.
    sort_key = F.shiftleft("size", 32) + F.hash("set_id", "bucket")
    representatives = (
        buckets.groupBy("bucket")
        .agg(
            F.min_by("set_id", sort_key).alias("leader"),
            F.min("size").alias("leader_size"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
    )
    return (
        join_on_keys(buckets, representatives, ["bucket"])
        .filter(F.col("set_id") != F.col("leader"))
        .select(
            "set_id", "leader", (F.col("size") + F.col("leader_size")).alias("sizes")
        )
        .distinct()
    )


def _compute_similarities(candidates: DataFrame, set_items: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of candidate pairs.

    Semi-joins the smaller set's items to the larger set's, so no set is collected into one row.
    """
    items = set_items.select("set_id", "item")
    return (
        candidates.join(items.toDF("leader", "item"), "leader")
        .join(items, ["set_id", "item"], "left_semi")
        .groupBy("set_id", "leader", "sizes")
        .agg((F.count("*") / (F.col("sizes") - F.count("*"))).alias("jaccard"))
    )
