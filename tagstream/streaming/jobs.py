"""Long-running streaming queries sharing the batch transforms.

Every query keeps its own checkpoint, so ingest, archive and counting resume
independently. Sinks are written from ``foreachBatch`` in ways that make a replayed
micro-batch harmless: a log segment or rejects segment named by the batch id is
overwritten, and the upserts are idempotent.
"""

import threading
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream.operators import counts as C
from tagstream.operators import decode as D
from tagstream.operators import ingest as I
from tagstream.operators import tags as G
from tagstream.sources import tables as TB
from tagstream.sources import topic as TP
from tagstream.sources.files import path_exists
from tagstream.streaming.tweets import tweet_tag_changes

#: Names of the windowed views the window-count streams keep.
WINDOW_VIEW = "window_counts"
PANE_VIEW = "pane_counts"
_WINDOW_DDL = "window_start timestamp, window_end timestamp, hashtag string, count bigint, window_hour bigint"
#: Partition column of windowed views: hours since the epoch of the window start.
WINDOW_PARTITION = "window_hour"


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


def _start(writer, checkpoint: str, trigger=None, name=None, state_partitions=None, session=None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes its number of state partitions.

    A stateful query keeps as many state partitions as the session's shuffle
    partitions when it first starts (later restarts take the number from the
    checkpoint). The query captures the session's settings when it starts, so the
    setting is changed only around the start.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    if state_partitions is None:
        return writer.start()
    conf = session.conf
    with _START_LOCK:
        before = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, before)


def stream_ingest(
    statuses: DataFrame, target: str, checkpoint: str, name: str = "ingest", trigger=None, fmt: str = "folder", options=None
) -> StreamingQuery:
    """Continuously publish English statuses to a log: a folder or, with ``fmt="kafka"``, a topic.

    In a folder, each micro-batch is appended under the name of the stream and the batch id, so a
    batch that is run again after a failure replaces itself: no message is lost or repeated
    across stops and restarts. A topic may get such a batch twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        TP.topic_publish(I.statuses_to_messages(batch), target, f"{name}-{batch_id:012d}", fmt, options)

    return _start(statuses.writeStream.foreachBatch(publish), checkpoint, trigger)


def stream_archive(
    messages: DataFrame, wh: TB.Warehouse, checkpoint: str, name: str = "archive", trigger=None
) -> StreamingQuery:
    """Continuously archive log records into the master table, rejects set aside.

    A bad message is a reject, never an error. The merge is idempotent, so replaying a
    micro-batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            wh.write_rejects(D.topic_rejects(batch), f"{name}-{batch_id:012d}")
            wh.upsert_master(D.master_mapping(batch))
        finally:
            batch.unpersist()

    return _start(messages.writeStream.foreachBatch(merge), checkpoint, trigger)


def show_leaders(counts: DataFrame, batch_id: int, k: int = C.TOP_K) -> None:
    """Print the ``k`` leading tags of a micro-batch's counts, ties by tag."""
    print(f"micro-batch {batch_id}: leading hashtags")
    C.hashtag_top_k(counts, k).show(k, truncate=False)


def stream_hashtag_counts(
    messages: DataFrame,
    wh: TB.Warehouse,
    checkpoint: str,
    on_batch=show_leaders,
    trigger=None,
    state_partitions=None,
    as_of_ms=None,
) -> StreamingQuery:
    """Speed layer: running counts per tag, the whole result stored after every micro-batch.

    Complete mode keeps one state row per tag and re-emits all of them; the stored view
    is replaced each time, so replayed batches store the same counts. ``as_of_ms`` is the
    refresh that the counts follow.
    """
    running = C.hashtag_count(G.message_tokens(messages))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            wh.overwrite(TB.REALTIME_VIEW, batch, as_of_ms)
            if on_batch is not None:
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = running.writeStream.outputMode("complete").foreachBatch(store)
    return _start(writer, checkpoint, trigger, state_partitions=state_partitions, session=messages.sparkSession)


#: Appended changes of a count view are folded into it once in so many micro-batches.
FOLD_EVERY = 100


def _append(wh: TB.Warehouse, counts: DataFrame, batch_id: int) -> None:
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        wh.fold(TB.REALTIME_VIEW, before=batch_id)
    wh.append_counts(TB.REALTIME_VIEW, counts, batch_id)


def _start_appending(wh: TB.Warehouse, checkpoint: str) -> None:
    """Fold what an earlier stream appended: a new one numbers its micro-batches from 0 again."""
    if not path_exists(wh.spark, f"{checkpoint}/offsets"):
        wh.fold(TB.REALTIME_VIEW)


def stream_hashtag_updates(
    messages: DataFrame, wh: TB.Warehouse, checkpoint: str, trigger=None, state_partitions=None
) -> StreamingQuery:
    """Speed layer for many tags: only the tags a micro-batch changed are written.

    Update mode emits the new running count of each tag seen in the batch. They are appended to
    the realtime view, which is read with ``Warehouse.counts``; other stored tags stay.
    """
    _start_appending(wh, checkpoint)
    running = C.hashtag_count(G.message_tokens(messages))
    writer = running.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: _append(wh, batch, batch_id))
    return _start(writer, checkpoint, trigger, state_partitions=state_partitions, session=messages.sparkSession)


def stream_tweet_counts(
    messages: DataFrame, wh: TB.Warehouse, checkpoint: str, trigger=None, state_partitions=None
) -> StreamingQuery:
    """Speed layer that counts every tweet once, with the tags of its latest message.

    Each micro-batch adds what its tweets gain and lose to the stored counts of those tags, and
    appends the sums to the realtime view, which is read with ``Warehouse.counts``. A new stream
    starts from an empty view. A micro-batch that is run again adds to the counts before it.
    """
    if not path_exists(wh.spark, f"{checkpoint}/offsets"):
        wh.truncate(TB.REALTIME_VIEW)

    def store(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("hashtag").agg(F.sum("change").alias("change")).where("change <> 0")
        sums = changes.join(wh.counts(TB.REALTIME_VIEW, before=batch_id), "hashtag", "left")
        _append(wh, sums.select("hashtag", (F.coalesce("count", F.lit(0)) + F.col("change")).alias("count")), batch_id)

    writer = tweet_tag_changes(messages).writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, trigger, state_partitions=state_partitions, session=messages.sparkSession)


def stream_restart(
    query,
    wh: TB.Warehouse,
    messages_factory,
    checkpoint: str,
    cutoff,
    trigger=None,
    on_batch=show_leaders,
    state_partitions=None,
) -> StreamingQuery:
    """Reset the speed layer: stop counting, empty the view, count again from ``cutoff``.

    The old query is stopped before the view is emptied, so it cannot write stale counts
    back. The new query gets a new checkpoint, hence empty state. ``messages_factory(cutoff)``
    returns the record stream that starts there, as ``stream_topic(..., since=cutoff)`` does.
    ``query`` may be None for the first start.
    """
    if query is not None:
        query.stop()
    as_of_ms = int(cutoff.timestamp() * 1000)
    wh.truncate(TB.REALTIME_VIEW, as_of_ms)
    return stream_hashtag_counts(
        messages_factory(cutoff), wh, checkpoint, on_batch, trigger, state_partitions, as_of_ms
    )


def keep_resetting(wh: TB.Warehouse, messages_factory, checkpoint_root: str, period_seconds: float = 180.0, repeats=None):
    """Reset the speed layer every ``period_seconds``, each time from the reset time on.

    Runs in the calling thread until ``repeats`` resets have happened (forever when None)
    and returns the last running query.
    """
    query, done = None, 0
    while repeats is None or done < repeats:
        # A fixed time: a running stream would evaluate a "now" expression anew in every micro-batch.
        cutoff = datetime.now(timezone.utc)
        checkpoint = f"{checkpoint_root}/reset-{int(cutoff.timestamp() * 1000)}"
        query = stream_restart(query, wh, messages_factory, checkpoint, cutoff)
        done += 1
        if repeats is None or done < repeats:
            time.sleep(period_seconds)
    return query


def _windowed_counts(messages: DataFrame, duration: str, watermark=None) -> DataFrame:
    tokens = G.message_tokens(messages, "created_date").filter(F.col("created_date").isNotNull())
    tokens = tokens.withColumn("event_time", C.event_time())
    if watermark:
        tokens = tokens.withWatermark("event_time", watermark)
    return (
        tokens.groupBy(F.window("event_time", duration).alias("w"), "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "count")
    )


def stream_window_counts(
    messages: DataFrame,
    wh: TB.Warehouse,
    checkpoint: str,
    duration: str = C.PERIOD,
    view: str = WINDOW_VIEW,
    trigger=None,
    state_partitions=None,
) -> StreamingQuery:
    """Creation-time window counts per tag, kept for every window with no lateness limit.

    Update mode emits the windows a micro-batch changed; they are upserted into a view
    keyed by window and tag and partitioned by the hour of the window start, so a batch
    rewrites only the hours it touched, not the whole history.
    """
    wh.create_keyed_view(view, _WINDOW_DDL, partition=WINDOW_PARTITION)
    counts = _windowed_counts(messages, duration)
    hour = F.floor(F.unix_seconds("window_start") / 3600).cast("bigint")

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(WINDOW_PARTITION, hour).persist()
        try:
            wh.upsert_view(view, rows, keys=("window_start", "hashtag"), partition=WINDOW_PARTITION)
        finally:
            rows.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(store)
    return _start(writer, checkpoint, trigger, state_partitions=state_partitions, session=messages.sparkSession)


def stream_closed_windows(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    duration: str = C.PERIOD,
    lateness: str = C.PERIOD,
    trigger=None,
    state_partitions=None,
) -> StreamingQuery:
    """Window counts with a lateness limit, each window written once when it closes.

    Append mode with a watermark drops records later than ``lateness`` and bounds the
    state; the file sink commits each batch exactly once.
    """
    counts = _windowed_counts(messages, duration, watermark=lateness)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint, trigger, state_partitions=state_partitions, session=messages.sparkSession)
