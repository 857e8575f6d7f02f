"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame, functions as F

from tagstream.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; rows with a null are
    ignored. A component is named by its smallest node. Rounds of large-star and
    small-star contraction run until the edges form stars; each round is written to the
    shared checkpoint folder, and a node with very many edges is folded by partial
    aggregation before any shuffle. No edges give an empty result.
    """
    stars = materialize(_down(edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")))
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = materialize(_small_star(_large_star(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``a`` to its smaller node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.where("b > a").join(least, "a")
    return _down(moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return _down(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(38,0)")), F.bit_xor(mixed)).first())
