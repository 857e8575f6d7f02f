"""Bounded-memory estimates: heavy-hitter top-k and distinct counts.

Both use Spark's mergeable sketches: every task folds its own rows into one of fixed size,
so shuffles depend on the number of tasks, not on the vocabulary.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest overestimate, as a share of all tokens, allowed for approximate top-k.
EPSILON = 0.001
#: Tasks that merge the sketches of all others before the last merge.
MERGERS = 64
#: Relative standard error of the distinct-count sketches. Spark's HyperLogLog++ keeps
#: a dense register array per group, so a report with one group per tag uses the
#: largest error allowed (registers a quarter the size); one with few groups can
#: afford the finer sketch.
DISTINCT_RSD = 0.01
PER_TAG_RSD = 0.02


def approx_hashtag_top_k(tags: DataFrame, k: int = 20, epsilon: float = EPSILON) -> DataFrame:
    """``(hashtag, approx_count, rank)`` of the ``k`` leading tags, overestimating by at most ``epsilon * N``.

    A sketch that tracks m tags overestimates by at most 3.5 N / m, so ``10 / epsilon`` tags
    leave room. Sketches of tasks are merged in two steps, so no task merges them all.
    Where more tags than that have nearly equal, tiny shares, the sketches name fewer than ``k``,
    and exact counts of the others fill up.
    """
    tracked = max(k, math.ceil(10 / epsilon))
    parts = tags.groupBy((F.spark_partition_id() % MERGERS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(hashtag, {tracked})").alias("sketch")
    )
    merged = parts.agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
    top = merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {k}))"))
    found = [(r["item"], r["count"]) for r in top.collect()]
    if len(found) < k:
        others = tags.where(~F.col("hashtag").isin([tag for tag, _ in found])) if found else tags
        exact = others.groupBy("hashtag").count().orderBy(F.desc("count"), "hashtag").limit(k - len(found))
        found += [tuple(r) for r in exact.collect()]
    ranked = sorted(found, key=lambda one: (-one[1], one[0].encode()))
    rows = [(tag, count, rank) for rank, (tag, count) in enumerate(ranked, 1)]
    return tags.sparkSession.createDataFrame(rows, "hashtag string, approx_count long, rank int")


def approx_distinct_per_key(df: DataFrame, keys, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group of ``keys``."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))
