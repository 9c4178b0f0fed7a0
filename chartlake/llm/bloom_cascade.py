"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives within
the key universe, the third encodes the members that are false positives of the second, and so on
until a level has no false positives. Sizing follows Larisch et al., "CRLite" (2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.expressions import constant, let
from chartlake.storage.scratch import materialize

# Each level costs a Spark job, so later levels use a few more bits to keep the cascade short.
_LATER_LEVEL_FPP = 1 / 64


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, stored as 64-bit words, with ``hashes`` hash functions per key."""

    seed: int
    hashes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, fpp: float, seed: int) -> "BloomLevel":
        """Build a filter from the ``num_keys`` values in the ``key`` column."""
        num_hashes = max(1, math.ceil(-math.log2(fpp)))
        level = cls(
            seed, num_hashes, [0] * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        positions = F.transform(level._turns(), lambda i: level._place(F.col("key"), i))
        bits = keys.select(F.explode(positions).alias("place"))
        word = F.expr("bit_or(shiftleft(1L, int(place % 64)))")
        for index, value in bits.groupBy(F.shiftright("place", 6)).agg(word).collect():
            level.words[index] = value
        return level

    def accepts(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. Only false positives are possible."""
        words = constant(self.words, "array<long>")

        def is_bit_set(position: Column) -> Column:
            return F.getbit(words[F.shiftright(position, 6)], position % 64) == 1

        return F.forall(self._turns(), lambda i: let(self._place(key, i), is_bit_set))

    def _turns(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _place(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), F.lit(64 * len(self.words))
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternately encode member keys and false positives from the universe."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade that separates ``members`` from the rest of ``universe``.

        Both inputs have a single column; nulls are ignored. The first level yields about as many
        false positives as there are members, so only those keys and the members are shuffled.
        Each member costs 1.44 * log2(universe / members) + 9 bits.
        """
        members = members.toDF("key").dropna().distinct()
        universe = universe.toDF("key").dropna()
        if not (num_keys := members.count()):
            return cls(())
        universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
        levels = [
            BloomLevel.of(
                members, num_keys, num_keys / max(universe_size, 2 * num_keys), seed=0
            )
        ]
        key, is_member = F.col("key"), F.col("listed")
        positives = universe.filter(levels[0].accepts(key)).withColumn(
            "listed", F.lit(False)
        )
        labeled_keys = positives.union(members.withColumn("listed", F.lit(True)))
        candidates = materialize(
            labeled_keys.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        while True:
            should_encode = ~is_member if len(levels) % 2 else is_member
            false_positives = candidates.filter(should_encode)
            if not (num_keys := false_positives.count()):
                return cls(tuple(levels))
            levels.append(
                BloomLevel.of(
                    false_positives, num_keys, _LATER_LEVEL_FPP, seed=len(levels)
                )
            )
            candidates = candidates.filter(should_encode | levels[-1].accepts(key))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Exact for members and for keys in the universe."""
        result = F.lit(False)
        for level in reversed(self.levels):
            result = level.accepts(key) & ~result
        return key.isNotNull() & result
