"""Hashtag counts: totals, ranks, top-k and time windows.

All counts are occurrences. Aggregations are partial on the map side, so a tag that
holds a large share of all rows is collapsed per task before the shuffle and never
lands whole in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.sources.files import materialize

#: Default period of a realtime epoch and of creation-time windows.
PERIOD = "3 minutes"
#: Default horizon and refresh period of the batch view.
HORIZON = "3 hours"
REFRESH = "30 minutes"
#: Default number of leading tags shown and served.
TOP_K = 20



def _rank_order():
    """Count descending, then tag ascending by code points (UTF-8 byte order)."""
    return [F.col("count").desc(), F.col("hashtag").asc()]


def hashtag_count(tags: DataFrame) -> DataFrame:
    """``(hashtag, count)``: occurrences per token."""
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_ranking(counts: DataFrame) -> DataFrame:
    """Every tag with its unique 1-based rank by count descending, then tag.

    The ranking is distributed: a range-partitioned sort places consecutive ranks in
    consecutive partitions, each row learns its position inside its partition from the
    row id Spark assigns, and a table with one row per partition supplies the offsets.
    No single task ever holds all tags. The sorted rows are checkpointed so that every
    consumer sees the same partitioning.
    """
    ordered = counts.select("hashtag", "count").orderBy(*_rank_order())
    # Row ids depend on which partition a row lands in, so the sorted rows are written
    # once: partition sizes and positions are then read from the same data.
    ordered = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()))
    ordered = ordered.select(
        "hashtag",
        "count",
        F.shiftright("_row", 33).alias("_part"),
        F.col("_row").bitwiseAND((1 << 33) - 1).alias("_pos"),
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so the window and join are cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.select(
        "hashtag", "count", (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("rank")
    )


def hashtag_top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` leading tags with ranks 1..k; ties by count are broken by tag.

    Sort plus limit plans as a per-partition top-k merged once, so only ``k`` rows per
    task move.
    """
    top = counts.select("hashtag", "count").orderBy(*_rank_order()).limit(k)
    return top.select(
        "hashtag", "count", F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("rank")
    )


#: Creation dates from year 1 to 9999, with a day of room for windows at either end.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def event_time(created_date: str = "created_date"):
    """Event time of a tweet from its epoch-millisecond creation date; null outside years 1 to 9999."""
    created = F.col(created_date)
    return F.when(created.between(FIRST_MS, LAST_MS), F.timestamp_millis(created))


def epoch_hashtag_counts(tags: DataFrame, period: str = PERIOD, time_col=None) -> DataFrame:
    """Counts per tag in consecutive epoch-aligned windows ``[start, start + period)``.

    Rows without a time fall in no window. ``time_col`` defaults to the event time of
    ``created_date``.
    """
    ts = event_time() if time_col is None else time_col
    windowed = tags.filter(ts.isNotNull()).select(F.window(ts, period).alias("w"), "hashtag")
    return (
        windowed.groupBy("w", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "hashtag",
            "count",
        )
    )


_UNIT_MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as '3 minutes' or '1 hour 30 minutes'."""
    parts = duration.lower().split()
    if not parts or len(parts) % 2:
        raise ValueError(f"not a duration: {duration!r}")
    total = 0
    for amount, unit in zip(parts[::2], parts[1::2]):
        total += int(amount) * _UNIT_MICROS[unit.rstrip("s")]
    return total


def sliding_hashtag_counts(
    tags: DataFrame, horizon: str = HORIZON, every: str = REFRESH, time_col=None
) -> DataFrame:
    """Counts per tag in windows ``[s, s + horizon)`` for every multiple ``s`` of ``every``.

    Tokens are first counted per pane of length ``every``; each pane then feeds the
    ``horizon / every`` windows that contain it. Only pane counts are replicated, never
    input rows.
    """
    ts = event_time() if time_col is None else time_col
    pane_us = duration_micros(every)
    micros = F.unix_micros(ts)
    pane_start = micros - F.pmod(micros, F.lit(pane_us))
    pane_counts = (
        tags.filter(ts.isNotNull())
        .select(pane_start.alias("pane"), "hashtag")
        .groupBy("pane", "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return windows_of_panes(pane_counts, horizon, every)


def windows_of_panes(pane_counts: DataFrame, horizon: str = HORIZON, every: str = REFRESH) -> DataFrame:
    """Sliding window counts from counts ``n`` per tag and ``pane``, its start in microseconds."""
    pane_us, horizon_us = duration_micros(every), duration_micros(horizon)
    if horizon_us % pane_us:
        raise ValueError("the horizon must be a whole number of refresh periods")
    panes = horizon_us // pane_us
    expanded = pane_counts.select(
        "hashtag",
        "n",
        F.explode(F.sequence(F.lit(0), F.lit(panes - 1))).alias("i"),
        "pane",
    ).select(
        "hashtag",
        "n",
        (F.col("pane") - F.col("i").cast("bigint") * F.lit(pane_us)).alias("start_us"),
    )
    return (
        expanded.groupBy("start_us", "hashtag")
        .agg(F.sum("n").alias("count"))
        .select(
            F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + F.lit(horizon_us)).alias("window_end"),
            "hashtag",
            F.col("count").cast("bigint").alias("count"),
        )
    )


def period_counts(tags: DataFrame, time_col, launch, period: str = PERIOD) -> DataFrame:
    """Counts per tag in periods ``[launch + kP, launch + (k+1)P)`` of ``time_col``.

    Rows before ``launch`` belong to no period. ``launch`` is a timestamp literal or
    column.
    """
    period_us = duration_micros(period)
    launch_us = F.unix_micros(F.lit(launch) if not hasattr(launch, "alias") else launch)
    since = F.unix_micros(time_col) - launch_us
    start = launch_us + (since - F.pmod(since, F.lit(period_us)))
    return (
        tags.filter(since >= 0)
        .select(F.timestamp_micros(start).alias("period_start"), "hashtag")
        .groupBy("period_start", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def window_top_k(window_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` leading tags of every window, ranked by count then tag.

    A rank filter over a window function lets Spark cut each window to ``k`` rows per
    task before the shuffle, so a busy window never arrives whole in one task.
    """
    w = Window.partitionBy("window_start").orderBy(*_rank_order())
    ranked = window_counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def hashtag_trend(window_counts: DataFrame) -> DataFrame:
    """Each tag's count per window next to its count in the window just before.

    ``previous`` is 0 when the tag did not occur in the immediately preceding window;
    ``change`` is the difference. Rows exist where the tag occurs. Each tag's windows
    are few (bounded by the time span, not by the tag's popularity), so grouping by tag
    carries no skew.
    """
    w = Window.partitionBy("hashtag").orderBy("window_start")
    prior = window_counts.select(
        "window_start",
        "window_end",
        "hashtag",
        "count",
        F.lag("window_end").over(w).alias("_prev_end"),
        F.lag("count").over(w).alias("_prev_count"),
    )
    previous = F.when(F.col("_prev_end") == F.col("window_start"), F.col("_prev_count")).otherwise(F.lit(0))
    return prior.select(
        "window_start",
        "window_end",
        "hashtag",
        "count",
        previous.cast("bigint").alias("previous"),
        (F.col("count") - previous).cast("bigint").alias("change"),
    )


def tag_first_seen(tags: DataFrame) -> DataFrame:
    """Per tag: earliest creation date, earliest log time and number of occurrences.

    ``tags`` holds ``hashtag``, ``created_date`` and the log ``timestamp``. Partial
    aggregation keeps a popular tag from landing whole in one task.
    """
    return tags.groupBy("hashtag").agg(
        F.min("created_date").alias("first_created_date"),
        F.min("timestamp").alias("first_logged"),
        F.count(F.lit(1)).alias("occurrences"),
    )
