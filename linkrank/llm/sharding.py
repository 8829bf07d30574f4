"""Rendezvous sharding: every record key picks the shard that scores highest for it.

A shard's score for a key is a hash of both, scaled by the shard's weight, so
keys spread in proportion to the weights.  A new shard can only win keys for
itself: no record moves between the shards that were there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to.

    A shard of weight 0 takes nothing; at least one weight must be positive.
    All null keys belong to one shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    shards = F.array(
        *[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0]
    )

    def cost(s: Column) -> Column:
        # An even number in (0, 1) from the upper 53 bits of the hash; its exponential
        # arrival time at a rate of the weight decides, the earliest wins.
        even = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(even) / s["weight"]).alias("cost"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, cost))["shard"]
