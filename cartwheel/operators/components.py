"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpointed


def group_members(members: DataFrame, member: str, key: str) -> DataFrame:
    """Group the members that share a key, directly or through others.

    ``members`` has one row per member and key.  Returns each member with a key
    and its ``group_id``, the smallest member of its group.  Each round gives a
    key the smallest group among its members and a member the smallest among
    its keys, and then lets every group take over the group of its first
    member, which shortens long chains by half or more.  NULLs link nothing.
    """
    pairs = members.select(F.col(member).alias("m"), F.col(key).alias("k")).dropna().distinct()
    pairs = checkpointed(pairs)
    groups = checkpointed(pairs.select("m", F.col("m").alias("g")).distinct())
    while True:
        lowest = pairs.join(groups, "m").groupBy("k").agg(F.min("g").alias("g"))
        near = pairs.join(lowest, "k").groupBy("m").agg(F.min("g").alias("near"))
        # The group that was each member's own hears of the smaller one, too.
        told = groups.join(near, "m").groupBy("g").agg(F.min("near").alias("low"))
        ahead = told.select(F.col("g").alias("low"), F.col("low").alias("next"))
        jump = told.join(ahead, "low", "left").select("g", F.least("low", "next").alias("new"))
        new = groups.join(jump, "g").select("m", F.col("new").alias("g"), (F.col("g") != F.col("new")).alias("moved"))
        new = checkpointed(new)
        groups = new.select("m", "g")
        if new.where("moved").isEmpty():
            return groups.select(F.col("m").alias(member), F.col("g").alias("group_id"))
