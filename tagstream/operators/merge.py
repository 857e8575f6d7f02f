"""Keyed merges: the master-table upsert, view upserts and the serving merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions import hashtag_lower
from tagstream.schemas import MASTER_VALUE_COLUMNS, TWEET_COLUMNS

#: Order of a message in the log: later log time wins, then partition, then offset.
LOG_ORDER = ("timestamp", "partition", "offset")


def _order(rank: int, cols) -> F.Column:
    return F.struct(F.lit(rank).alias("_source"), *[F.col(c) for c in cols])


def latest_values(changes: DataFrame, order_cols=LOG_ORDER) -> DataFrame:
    """One row per tweet id: each column's latest non-null value among ``changes``.

    ``max_by`` aggregates partially on the map side, so a tweet resent many times is
    folded per task before the shuffle.
    """
    order = _order(1, order_cols)
    return changes.groupBy("tweet_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in MASTER_VALUE_COLUMNS]
    )


def master_upsert(current: DataFrame, changes: DataFrame, order_cols=LOG_ORDER) -> DataFrame:
    """The master table after merging ``changes`` into ``current``, one row per tweet id.

    Stored rows rank oldest; messages follow in log order. Every column takes its value
    from the latest candidate where it is not null. Replaying the same changes, or any
    in-order split of them, gives the same table. Columns that a caller doesn't read are
    pruned from both sides of the one join.
    """
    new, old = latest_values(changes, order_cols).alias("n"), current.alias("o")
    return new.join(old, F.col("n.tweet_id") == F.col("o.tweet_id"), "full").select(
        *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in TWEET_COLUMNS]
    )


def without_removed(tweets: DataFrame, deletions: DataFrame, scrubs: DataFrame) -> DataFrame:
    """Tweets as removal notices leave them; notices may repeat.

    ``deletions`` names tweets by ``tweet_id``. ``scrubs`` takes the location from the tweets of a
    ``user_id`` up to the tweet id ``up_to``.
    """
    limits = scrubs.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max("up_to").alias("up_to"))
    kept = tweets.join(deletions.select("tweet_id").distinct(), "tweet_id", "left_anti").join(limits, "user_id", "left")
    scrubbed = F.when(F.col("up_to").isNull() | (F.col("tweet_id") > F.col("up_to")), F.col("user_loc"))
    return kept.withColumn("user_loc", scrubbed).select(tweets.columns)


def view_upsert(current: DataFrame, counts: DataFrame) -> DataFrame:
    """A count view after writing ``counts``: they replace stored counts, other tags stay."""
    counts = counts.select("hashtag", "count")
    kept = current.select("hashtag", "count").join(counts.select("hashtag"), "hashtag", "left_anti")
    return kept.unionByName(counts)


def serving_merge(batch: DataFrame, realtime: DataFrame) -> DataFrame:
    """One count per tag: batch count plus realtime count, a missing side counting 0."""
    both = batch.select("hashtag", "count").unionByName(realtime.select("hashtag", "count"))
    return both.groupBy("hashtag").agg(F.sum("count").cast("bigint").alias("count"))


def serving_sides(batch: DataFrame, realtime: DataFrame) -> DataFrame:
    """``(hashtag, batch_count, realtime_count, count)`` for every tag with a non-zero side."""
    sides = batch.select("hashtag", F.col("count").alias("b"), F.lit(0).cast("bigint").alias("r")).unionByName(
        realtime.select("hashtag", F.lit(0).cast("bigint").alias("b"), F.col("count").alias("r"))
    )
    merged = sides.groupBy("hashtag").agg(
        F.sum("b").cast("bigint").alias("batch_count"), F.sum("r").cast("bigint").alias("realtime_count")
    )
    merged = merged.filter((F.col("batch_count") != 0) | (F.col("realtime_count") != 0))
    return merged.withColumn("count", F.col("batch_count") + F.col("realtime_count"))


def serving_lookup(spark, served: DataFrame, queries) -> DataFrame:
    """Counts for caller-typed tags: each query is lower-cased and matched exactly.

    The query list is the caller's and small; it is joined against the served counts,
    so the views are never collected.
    """
    asked = spark.createDataFrame([(q,) for q in queries], "query string").withColumn(
        "hashtag", hashtag_lower("query")
    )
    found = served.select("hashtag", "count").join(
        asked.select("hashtag").distinct(), "hashtag", "left_semi"
    )
    return asked.join(found, "hashtag", "left").select(
        "query", "hashtag", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
