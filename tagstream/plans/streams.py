"""Streaming jobs run to completion over a folder of landed tables.

Each function starts the stream over the landed table with an available-now trigger,
waits until everything has been processed and returns what the stream stored. Work
folders, checkpoints and tables are fresh and under the session's shared work folder.
"""

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import counts as C
from tagstream.operators import decode as D
from tagstream.plans import defaults as X
from tagstream.plans.jobs import _warehouse_with, archive_log, refresh_batch_view
from tagstream.schemas import TWEET_COLUMNS
from tagstream.sources import tables as TB
from tagstream.sources import topic as TP
from tagstream.sources.files import new_run_dir, status_source, table_path
from tagstream.streaming import jobs as SJ

_ONCE = {"availableNow": True}


def _cores(spark: SparkSession) -> int:
    """State partitions of a run-to-completion stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _log_stream(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    return TP.stream_topic(spark, table_path(tables_dir, "tweet_topic"), since=since)


def _run(query) -> None:
    query.awaitTermination()


def keep_serving(
    wh: TB.Warehouse, log_between, log_since, checkpoint_root: str, every: str = X.REFRESH, horizon: str = X.HORIZON, repeats=None, clock=time.time
):
    """Refresh the batch layer and reset the speed layer on one schedule, with one cutoff for both.

    At each multiple of ``every``, the messages logged since the last refresh are archived, the
    batch view is computed as of that time, and realtime counting starts anew from it.
    ``log_between(start, end)`` returns stored records (``start`` is None at first) and
    ``log_since(start)`` a record stream. Runs in the calling thread for ``repeats`` refreshes,
    forever when None, and returns the running query; ``jobs.serve`` merges the views at any time.
    """
    period, query, last, done = C.duration_micros(every) / 1e6, None, None, 0
    while repeats is None or done < repeats:
        seconds = clock() // period * period
        as_of = datetime.fromtimestamp(seconds, timezone.utc)
        archive_log(wh, log_between(last, as_of), f"refresh-{int(seconds)}")
        refresh_batch_view(wh, int(seconds * 1000), horizon)
        query = SJ.stream_restart(query, wh, log_since, f"{checkpoint_root}/reset-{int(seconds)}", as_of, on_batch=None)
        last, done = as_of, done + 1
        if repeats is None or done < repeats:
            time.sleep(max(0.0, seconds + period - clock()))
    return query


def ingest_statuses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish landed statuses as a stream; the published messages read back and decoded."""
    run = new_run_dir(spark, "ingest-stream")
    statuses = status_source(spark, table_path(tables_dir, "statuses"), streaming=True)
    _run(SJ.stream_ingest(statuses, f"{run}/log", f"{run}/checkpoints/ingest", trigger=_ONCE))
    log = TP.read_topic(spark, f"{run}/log", "folder")
    return D.tweet_decode(log).select(*TWEET_COLUMNS)


def archive_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored master table after archiving the log as a stream."""
    run, wh = _warehouse_with(spark, tables_dir, "archive-stream", TB.MASTER)
    _run(SJ.stream_archive(_log_stream(spark, tables_dir), wh, f"{run}/checkpoints/archive", trigger=_ONCE))
    return wh.master()


def realtime_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The realtime view after the speed layer has counted the whole log."""
    run = new_run_dir(spark, "realtime")
    wh = TB.new_warehouse(spark, run)
    query = SJ.stream_hashtag_counts(
        _log_stream(spark, tables_dir), wh, f"{run}/checkpoints/counts", trigger=_ONCE, state_partitions=_cores(spark)
    )
    _run(query)
    return wh.table(TB.REALTIME_VIEW)


def realtime_counts_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored realtime view after writing only changed running counts into it."""
    run, wh = _warehouse_with(spark, tables_dir, "realtime-update", TB.REALTIME_VIEW)
    query = SJ.stream_hashtag_updates(
        _log_stream(spark, tables_dir), wh, f"{run}/checkpoints/updates", trigger=_ONCE, state_partitions=_cores(spark)
    )
    _run(query)
    return wh.counts(TB.REALTIME_VIEW)


def realtime_counts_per_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored realtime view after counting every tweet of the log once, in its latest form."""
    run = new_run_dir(spark, "realtime-tweets")
    wh = TB.new_warehouse(spark, run)
    query = SJ.stream_tweet_counts(
        _log_stream(spark, tables_dir), wh, f"{run}/checkpoints/tweets", trigger=_ONCE, state_partitions=_cores(spark)
    )
    _run(query)
    return wh.counts(TB.REALTIME_VIEW)


def realtime_reset_restart(spark: SparkSession, tables_dir: str, cutoff=X.CUTOFF) -> DataFrame:
    """The realtime view after a reset at ``cutoff``: only records logged from then on count."""
    run, wh = _warehouse_with(spark, tables_dir, "realtime-reset", TB.REALTIME_VIEW)
    before = SJ.stream_hashtag_counts(
        _log_stream(spark, tables_dir), wh, f"{run}/checkpoints/before", on_batch=None, trigger=_ONCE,
        state_partitions=_cores(spark),
    )
    _run(before)
    after = SJ.stream_restart(
        before, wh, lambda since: _log_stream(spark, tables_dir, since), f"{run}/checkpoints/after", cutoff,
        trigger=_ONCE, on_batch=None, state_partitions=_cores(spark),
    )
    _run(after)
    return wh.table(TB.REALTIME_VIEW)


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-minute creation-time window counts kept by a stream over the log."""
    run = new_run_dir(spark, "window-stream")
    wh = TB.new_warehouse(spark, run)
    query = SJ.stream_window_counts(
        _log_stream(spark, tables_dir), wh, f"{run}/checkpoints/windows", trigger=_ONCE, state_partitions=_cores(spark)
    )
    _run(query)
    return wh.table(SJ.WINDOW_VIEW).drop(SJ.WINDOW_PARTITION)


def stream_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding three-hour windows every 30 minutes, from half-hour panes kept by a stream over the log."""
    run = new_run_dir(spark, "sliding-stream")
    wh = TB.new_warehouse(spark, run)
    query = SJ.stream_window_counts(
        _log_stream(spark, tables_dir), wh, f"{run}/checkpoints/panes",
        duration=X.REFRESH, view=SJ.PANE_VIEW, trigger=_ONCE, state_partitions=_cores(spark),
    )
    _run(query)
    panes = wh.table(SJ.PANE_VIEW).select("hashtag", F.unix_micros("window_start").alias("pane"), F.col("count").alias("n"))
    return C.windows_of_panes(panes, X.HORIZON, X.REFRESH)


def epoch_hashtag_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed three-minute windows of a stream with a three-minute lateness limit."""
    run = new_run_dir(spark, "closed-windows")
    out = f"{run}/closed_windows"
    query = SJ.stream_closed_windows(
        _log_stream(spark, tables_dir), out, f"{run}/checkpoints/closed", trigger=_ONCE, state_partitions=_cores(spark)
    )
    _run(query)
    return spark.read.schema("window_start timestamp, window_end timestamp, hashtag string, count bigint").parquet(out)
