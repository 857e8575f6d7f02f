"""Gapless positions within groups of any size."""

from pyspark.sql import DataFrame, Window, functions as F

from tagstream.sources.files import materialize


def with_position(rows: DataFrame, group: str, order: list, name: str) -> DataFrame:
    """``rows`` with each row's position from 0 within its ``group``, as column ``name``.

    No task holds a whole group: rows are written once to the shared checkpoint folder,
    numbered within their stored partition, and shifted by the sizes of the group's
    earlier partitions. Groups must not be null.
    """
    stored = materialize(rows).withColumn("_part", F.spark_partition_id())
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(group, "_part").count()
    shift = sizes.select(group, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    numbered = stored.withColumn(name, within.cast("long")).join(shift, [group, "_part"])
    return numbered.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
