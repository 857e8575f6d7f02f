"""Spread rows over shards so that adding a shard moves as few rows as possible.

Jump consistent hashing needs no table of shards: from shard b a key jumps ahead to shard
floor((b + 1) / r), with r a random number in (0, 1] that key and b fix, and stays at the
last shard below the shard count. One more shard leaves the path as it was, so a row
either stays or moves to the new shard.
"""

import math

from pyspark.sql import Column, DataFrame, functions as F

from tagstream.llm.ranks import with_position


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at, _):
        r = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.least((at["next"] + 1) / r, F.lit(float(shards))).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), ahead.alias("next"))).otherwise(at)

    def run(steps, start):
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = run(2 * math.ceil(math.log(shards + 1)) + 6, start)
    # A path visits each shard at most once, so as many steps as shards always end it.
    ended = F.transform(F.array(usual), lambda at: F.when(at["next"] >= shards, at).otherwise(run(shards, at)))
    return ended[0]["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with columns ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Rows with equal keys share a
    shard; columns of ``rows`` with the new names are replaced.
    """
    placed = rows.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    return with_position(placed, "shard", [key], "slot")
