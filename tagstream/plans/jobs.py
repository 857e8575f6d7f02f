"""Batch jobs over a folder of landed tables, one function per report or run.

Each function takes a session and the folder holding ``statuses``, ``tweet_topic``,
``master_dataset``, ``realtime_view`` and ``batch_view`` as Parquet tables, and returns
a DataFrame. Jobs that write (the archive, the views, the log) work on a fresh
warehouse and log under the session's shared work folder, never on the inputs, and
return what they stored, read back.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import functions as FN
from tagstream.operators import counts as C
from tagstream.operators import decode as D
from tagstream.operators import history as H
from tagstream.operators import ingest as I
from tagstream.operators import merge as M
from tagstream.operators import reports as R
from tagstream.operators import sketches as S
from tagstream.operators import tags as G
from tagstream.plans import defaults as X
from tagstream.schemas import POSITION, TWEET_COLUMNS
from tagstream.sources import tables as TB
from tagstream.sources import topic as TP
from tagstream.sources.files import new_run_dir, read_table


def _statuses(spark, tables_dir):
    return read_table(spark, tables_dir, "statuses")


def _topic(spark, tables_dir):
    return read_table(spark, tables_dir, "tweet_topic")


def _master(spark, tables_dir):
    return read_table(spark, tables_dir, "master_dataset")


def _in_range(created_date: str, as_of_ms: int, horizon: str):
    start = as_of_ms - C.duration_micros(horizon) // 1000
    col = F.col(created_date)
    return (col >= F.lit(start)) & (col < F.lit(as_of_ms))


# ---------------------------------------------------------------- statuses to tweets


def status_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed status as a flat tweet, without filtering."""
    return I.status_flatten(_statuses(spark, tables_dir))


def english_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statuses whose language is exactly English, unchanged."""
    return I.language_filter(_statuses(spark, tables_dir))


def retweet_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text each status carries as a tweet."""
    return _statuses(spark, tables_dir).select(F.col("id").alias("tweet_id"), FN.retweet_text().alias("content"))


def hashtag_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status's hashtag entities packed into one comma-separated string."""
    return _statuses(spark, tables_dir).select(F.col("id").alias("tweet_id"), FN.hashtag_pack().alias("hashtag"))


def created_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status's creation time in epoch milliseconds."""
    return _statuses(spark, tables_dir).select(
        F.col("id").alias("tweet_id"), FN.created_epoch_millis().alias("created_date")
    )


def tweet_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON message text of every English status."""
    return I.tweet_encode(I.status_flatten(I.language_filter(_statuses(spark, tables_dir))))


def status_hashtag_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K) -> DataFrame:
    """The ``k`` leading hashtags of English landed statuses."""
    tweets = I.status_flatten(I.language_filter(_statuses(spark, tables_dir)))
    return C.hashtag_top_k(C.hashtag_count(G.table_tokens(tweets.select("hashtag"))), k)


# ---------------------------------------------------------------- the log


def tweet_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log message parsed into the seven tweet fields."""
    return D.tweet_decode(_topic(spark, tables_dir))


def master_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages that carry a tweet id, as master rows with their log order."""
    return D.master_mapping(_topic(spark, tables_dir)).select(
        *POSITION, "timestamp", *TWEET_COLUMNS
    )


def topic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages the archive cannot store, with the reason, as set aside in the rejects table."""
    wh = TB.new_warehouse(spark, new_run_dir(spark, "rejects"))
    wh.write_rejects(D.topic_rejects(_topic(spark, tables_dir)), "batch")
    return wh.table(TB.REJECTS).drop("segment")


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition and reason, how many messages the archive would set aside."""
    return R.rejects_by_reason(D.topic_rejects(_topic(spark, tables_dir)))


def author_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K) -> DataFrame:
    """The ``k`` most active authors of the log, with their tag occurrences."""
    return R.author_top_k(_topic(spark, tables_dir), k)


def topic_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: size, offset and time range, and the next offset."""
    return R.topic_positions(_topic(spark, tables_dir))


def topic_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets the log carries more than once, with their number of distinct values."""
    return R.topic_repeat_report(_topic(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages logged more than three minutes after their tweet was created."""
    return R.late_message_report(_topic(spark, tables_dir))


def late_tag_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, the share of its log occurrences that came more than three minutes late."""
    return R.late_tag_share(_topic(spark, tables_dir))


def reset_start_positions(spark: SparkSession, tables_dir: str, reset_at=X.CUTOFF) -> DataFrame:
    """Where a counting stream that is reset at a given time starts in each log partition."""
    return R.reset_start_positions(_topic(spark, tables_dir), reset_at)


def topic_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the log's messages carry, in which JSON form, and which of them are lost."""
    return R.topic_field_report(_topic(spark, tables_dir))


def hashtag_present_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose raw hashtag string is present and not the sentinel 'null'."""
    return G.hashtag_present_filter(G.decoded_hashtags(_topic(spark, tables_dir)))


def hashtag_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's packed hashtag string, lower-cased."""
    return G.hashtag_lower_column(G.decoded_hashtags(_topic(spark, tables_dir)))


def hashtag_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-separated pieces of present, lower-cased hashtag strings, empty ones kept."""
    present = G.hashtag_present_filter(G.decoded_hashtags(_topic(spark, tables_dir)))
    return G.hashtag_explode(G.hashtag_lower_column(present)).select(*POSITION, "pos", "hashtag")


def empty_tag_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of the hashtag strings without the empty ones, positions kept."""
    return G.empty_tag_filter(hashtag_explode(spark, tables_dir))


def tweet_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence in the log."""
    return G.tweet_tags(_topic(spark, tables_dir)).select(*POSITION, "created_date", "hashtag")


def log_tokens(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Tokens of every log message with the named decoded fields."""
    return G.message_tokens(_topic(spark, tables_dir), *fields)


def hashtag_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact occurrences per lower-cased tag over the whole log."""
    return C.hashtag_count(log_tokens(spark, tables_dir))


def hashtag_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag of the log with its count and unique rank."""
    return C.hashtag_ranking(hashtag_count(spark, tables_dir))


def hashtag_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K) -> DataFrame:
    """The ``k`` most frequent tags of the whole log."""
    return C.hashtag_top_k(hashtag_count(spark, tables_dir), k)


def epoch_hashtag_counts(spark: SparkSession, tables_dir: str, period: str = X.PERIOD) -> DataFrame:
    """Occurrences per tag in every epoch-aligned creation-time window."""
    return C.epoch_hashtag_counts(log_tokens(spark, tables_dir, "created_date"), period)


def hashtag_trend(spark: SparkSession, tables_dir: str, period: str = X.PERIOD) -> DataFrame:
    """Each tag's window counts with the change from the window before."""
    return C.hashtag_trend(epoch_hashtag_counts(spark, tables_dir, period))


def tag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each tag first appeared in the log, by creation date and by log time."""
    return C.tag_first_seen(log_tokens(spark, tables_dir, "created_date", "timestamp"))


def window_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K, period: str = X.PERIOD) -> DataFrame:
    """The ``k`` leading tags of every creation-time window."""
    return C.window_top_k(epoch_hashtag_counts(spark, tables_dir, period), k)


def arrival_period_counts(
    spark: SparkSession, tables_dir: str, launch=X.LAUNCH, period: str = X.PERIOD
) -> DataFrame:
    """Occurrences per tag in every period of log arrival since ``launch``."""
    tags = G.message_tokens(_topic(spark, tables_dir), "timestamp")
    return C.period_counts(tags, F.col("timestamp"), launch, period)


def approx_hashtag_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K) -> DataFrame:
    """The ``k`` leading tags from bounded-memory summaries."""
    return S.approx_hashtag_top_k(log_tokens(spark, tables_dir), k)


def approx_distinct_tags_per_window(spark: SparkSession, tables_dir: str, period: str = X.PERIOD) -> DataFrame:
    """Estimated distinct tags in every creation-time window."""
    tags = log_tokens(spark, tables_dir, "created_date").filter(F.col("created_date").isNotNull())
    windowed = tags.select(F.window(C.event_time(), period).alias("w"), "hashtag")
    est = S.approx_distinct_per_key(windowed, ["w"], "hashtag", "distinct_tags")
    return est.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "distinct_tags"
    )


def approx_distinct_authors_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors of every tag."""
    tags = log_tokens(spark, tables_dir, "user_id")
    return S.approx_distinct_per_key(tags, ["hashtag"], "user_id", "authors", rsd=S.PER_TAG_RSD)


# ---------------------------------------------------------------- master table and views


def master_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table after merging every accepted log message (not stored)."""
    return M.master_upsert(_master(spark, tables_dir), D.master_mapping(_topic(spark, tables_dir)))


def master_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per tag over the merged archive, each tweet once."""
    return C.hashtag_count(G.table_tokens(master_upsert(spark, tables_dir).select("hashtag")))


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags used together in the merged archive, with their own numbers of tweets."""
    return R.hashtag_pairs(master_upsert(spark, tables_dir).select("hashtag"))


def hashtag_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags used for the same subject in the merged archive, and the tweets of each group."""
    return R.hashtag_groups(master_upsert(spark, tables_dir).select("tweet_id", "hashtag"))


def archive_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each archived tweet, with the time it held."""
    return H.archive_versions(_master(spark, tables_dir), D.master_mapping(_topic(spark, tables_dir)))


def leading_spells(spark: SparkSession, tables_dir: str, k: int = X.TOP_K, horizon: str = X.HORIZON, every: str = X.REFRESH) -> DataFrame:
    """When and how long each tag was among the ``k`` leading ones of the batch view."""
    tags = G.table_tokens(master_upsert(spark, tables_dir).select("created_date", "hashtag"), "created_date")
    # Years 1 to 9998, so that every refresh time has a date.
    created = F.when(F.col("created_date").between(-62_135_596_800_000, 253_370_764_799_999), F.timestamp_millis("created_date"))
    windows = C.sliding_hashtag_counts(tags, horizon, every, time_col=created)
    return H.leading_spells(C.window_top_k(windows, k).withColumnRenamed("window_end", "as_of"), every)


def serving_cycles(spark: SparkSession, tables_dir: str, every: str = X.REFRESH, horizon: str = X.HORIZON) -> DataFrame:
    """Run the system on its schedule over the whole log; what each cycle served, as stored.

    The archive of every refresh is read from the tweets' versions, so that the log is archived
    once. Afterwards both views hold the last cycle.
    """
    _, wh = _warehouse_with(spark, tables_dir, "cycles", TB.MASTER)
    messages = _topic(spark, tables_dir)
    served = H.serving_cycles(H.archive_versions(wh.master(), D.master_mapping(messages)), messages, every, horizon)
    wh.create_keyed_view(TB.CYCLES, "refreshed_at timestamp, hashtag string, batch_count bigint, realtime_count bigint, count bigint")
    wh.overwrite(TB.CYCLES, served)
    archive_log(wh, messages, "cycles")
    cycles = wh.table(TB.CYCLES)
    last = cycles.where(F.col("refreshed_at") == F.lit(cycles.agg(F.max("refreshed_at")).first()[0]))
    for view, side in ((TB.BATCH_VIEW, "batch_count"), (TB.REALTIME_VIEW, "realtime_count")):
        wh.overwrite(view, last.where(F.col(side) > 0).select("hashtag", F.col(side).alias("count")))
    return cycles


def batch_view_as_of(
    spark: SparkSession, tables_dir: str, as_of=X.CUTOFF, horizon: str = X.HORIZON
) -> DataFrame:
    """Counts over the stored master table in ``[as_of - horizon, as_of)``; stored as the batch view."""
    run = new_run_dir(spark, "batch-view")
    wh = TB.new_warehouse(spark, run)
    master = _master(spark, tables_dir)
    wh.overwrite(TB.BATCH_VIEW, _batch_counts(master, X.epoch_millis(as_of), horizon))
    return wh.table(TB.BATCH_VIEW)


def _batch_counts(master: DataFrame, as_of_ms: int, horizon: str) -> DataFrame:
    rows = master.filter(_in_range("created_date", as_of_ms, horizon))
    return C.hashtag_count(G.table_tokens(rows.select("hashtag")))


def batch_view_history(
    spark: SparkSession, tables_dir: str, horizon: str = X.HORIZON, every: str = X.REFRESH
) -> DataFrame:
    """The batch view at every refresh time, in one pass over the master table."""
    tags = G.table_tokens(_master(spark, tables_dir).select("created_date", "hashtag"), "created_date")
    windows = C.sliding_hashtag_counts(tags, horizon, every)
    return windows.select(F.col("window_end").alias("as_of"), "hashtag", "count")


def realtime_batch_gap(spark: SparkSession, tables_dir: str, as_of=X.CUTOFF, horizon: str = X.HORIZON) -> DataFrame:
    """Per tag, raw log occurrences against deduplicated archive occurrences in one range."""
    as_of_ms = X.epoch_millis(as_of)
    raw = log_tokens(spark, tables_dir, "created_date").filter(_in_range("created_date", as_of_ms, horizon))
    realtime = C.hashtag_count(raw)
    batch = _batch_counts(master_upsert(spark, tables_dir), as_of_ms, horizon)
    sides = M.serving_sides(batch, realtime)
    return sides.select(
        "hashtag", "realtime_count", "batch_count", (F.col("realtime_count") - F.col("batch_count")).alias("gap")
    )


def view_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K) -> DataFrame:
    """The ``k`` leading tags of the stored realtime view."""
    return C.hashtag_top_k(read_table(spark, tables_dir, "realtime_view"), k)


def serving_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batch and realtime views added into one count per tag."""
    return M.serving_merge(read_table(spark, tables_dir, "batch_view"), read_table(spark, tables_dir, "realtime_view"))


def serving_top_k(spark: SparkSession, tables_dir: str, k: int = X.TOP_K) -> DataFrame:
    """The ``k`` leading tags of the merged serving view."""
    return C.hashtag_top_k(serving_merge(spark, tables_dir), k)


def serving_lookup(spark: SparkSession, tables_dir: str, queries=X.LOOKUP_QUERIES) -> DataFrame:
    """Served counts for caller-typed tags, whatever their case."""
    return M.serving_lookup(spark, serving_merge(spark, tables_dir), queries)


def _warehouse_with(spark: SparkSession, tables_dir: str, job: str, *tables: str):
    """A fresh warehouse loaded with copies of the named landed tables."""
    run = new_run_dir(spark, job)
    wh = TB.new_warehouse(spark, run)
    for name in tables:
        if name == TB.MASTER:
            wh.load_master(_master(spark, tables_dir))
        else:
            wh.overwrite(name, read_table(spark, tables_dir, name))
    return run, wh


def view_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored realtime view after writing the log's counts into it."""
    _, wh = _warehouse_with(spark, tables_dir, "view-upsert", TB.REALTIME_VIEW)
    wh.upsert_view(TB.REALTIME_VIEW, hashtag_count(spark, tables_dir))
    return wh.table(TB.REALTIME_VIEW)


def view_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored realtime view after truncation: no rows, same columns."""
    _, wh = _warehouse_with(spark, tables_dir, "view-truncate", TB.REALTIME_VIEW)
    wh.truncate(TB.REALTIME_VIEW)
    return wh.table(TB.REALTIME_VIEW)


def archive_log(wh: TB.Warehouse, messages: DataFrame, segment: str) -> None:
    """Archive log records: rejects set aside under ``segment``, the rest upserted."""
    wh.write_rejects(D.topic_rejects(messages), segment)
    wh.upsert_master(D.master_mapping(messages))


def archive_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored master table after archiving the whole log in one run."""
    _, wh = _warehouse_with(spark, tables_dir, "archive", TB.MASTER)
    archive_log(wh, _topic(spark, tables_dir), "batch")
    return wh.master()


def refresh_batch_view(wh: TB.Warehouse, as_of_ms: int, horizon: str = X.HORIZON) -> None:
    """Recompute the batch view from the stored master table and overwrite it.

    Only the creation days inside the horizon are read.
    """
    start_ms = as_of_ms - C.duration_micros(horizon) // 1000
    rows = wh.master_created_between(start_ms, as_of_ms)
    wh.overwrite(TB.BATCH_VIEW, C.hashtag_count(G.table_tokens(rows.select("hashtag"))), as_of_ms)


def serve(wh: TB.Warehouse) -> bool:
    """Merge the batch and the realtime view into the serving view, if both belong to one refresh.

    While one of them is a refresh ahead, what was served last stays.
    """
    as_of_ms = wh.as_of(TB.BATCH_VIEW)
    if as_of_ms != wh.as_of(TB.REALTIME_VIEW):
        return False
    wh.overwrite(TB.SERVING_VIEW, M.serving_sides(wh.table(TB.BATCH_VIEW), wh.counts(TB.REALTIME_VIEW)), as_of_ms)
    return True


def keep_refreshing(
    wh: TB.Warehouse, messages_factory, every: str = X.REFRESH, horizon: str = X.HORIZON, repeats=None, clock=time.time
) -> None:
    """Run the batch layer on a period: archive the log, then refresh the batch view.

    Each refresh is as of the latest multiple of ``every`` since the epoch. Runs in
    the calling thread for ``repeats`` refreshes (forever when None); ``messages_factory``
    returns the log records to archive in that refresh.
    """
    period_ms = C.duration_micros(every) // 1000
    done = 0
    while repeats is None or done < repeats:
        now_ms = int(clock() * 1000)
        as_of_ms = now_ms - now_ms % period_ms
        archive_log(wh, messages_factory(), f"refresh-{as_of_ms}")
        refresh_batch_view(wh, as_of_ms, horizon)
        done += 1
        if repeats is None or done < repeats:
            time.sleep(max(0.0, (as_of_ms + period_ms) / 1000 - clock()))


def batch_view_refresh(spark: SparkSession, tables_dir: str, as_of=X.CUTOFF) -> DataFrame:
    """Archive the log, then recompute and overwrite the batch view."""
    _, wh = _warehouse_with(spark, tables_dir, "batch-refresh", TB.MASTER, TB.BATCH_VIEW)
    archive_log(wh, _topic(spark, tables_dir), "batch")
    refresh_batch_view(wh, X.epoch_millis(as_of))
    return wh.table(TB.BATCH_VIEW)


def refresh_serving(wh: TB.Warehouse, messages: DataFrame, cutoff_ms: int, horizon: str = X.HORIZON) -> None:
    """Write the batch view (archive before the cutoff), realtime view (log from it) and their merge."""
    refresh_batch_view(wh, cutoff_ms, horizon)
    decoded = D.decode_fields(messages, ["created_date", "hashtag"])
    recent = G.table_tokens(decoded.filter(F.col("created_date") >= F.lit(cutoff_ms)))
    wh.overwrite(TB.REALTIME_VIEW, C.hashtag_count(recent), cutoff_ms)
    serve(wh)


def serving_view_refresh(spark: SparkSession, tables_dir: str, cutoff=X.CUTOFF) -> DataFrame:
    """Archive the log, then build the batch, realtime and served views at ``cutoff``."""
    _, wh = _warehouse_with(spark, tables_dir, "serving-refresh", TB.MASTER)
    messages = _topic(spark, tables_dir)
    archive_log(wh, messages, "batch")
    refresh_serving(wh, messages, X.epoch_millis(cutoff))
    return wh.table(TB.SERVING_VIEW)


def publish_statuses(spark: SparkSession, statuses: DataFrame, log_dir: str, segment: str) -> DataFrame:
    """Append English statuses to a log folder; returns the records of this publish."""
    TP.publish_to_folder(I.statuses_to_messages(statuses), log_dir, segment)
    return TP.read_topic(spark, f"{log_dir}/segment={segment}", "folder")


def ingest_statuses_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all English landed statuses to a new log, read back and decoded."""
    run = new_run_dir(spark, "ingest")
    published = publish_statuses(spark, _statuses(spark, tables_dir), f"{run}/log", "batch-0")
    return D.tweet_decode(published).select(*TWEET_COLUMNS)


def backfill_log(
    spark: SparkSession, statuses: DataFrame, log: DataFrame, master: DataFrame, log_dir: str, segment: str
) -> DataFrame:
    """Publish the English statuses that neither ``log`` nor ``master`` holds; returns the new records.

    Run again over a log that holds them, it publishes nothing.
    """
    stored = D.decode_fields(log, ["tweet_id"]).unionByName(master.select("tweet_id"))
    return publish_statuses(spark, I.missing_statuses(statuses, stored), log_dir, segment)


def ingest_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair lost sends: landed English statuses in neither store, published and read back."""
    run = new_run_dir(spark, "backfill")
    landed, log, master = _statuses(spark, tables_dir), _topic(spark, tables_dir), _master(spark, tables_dir)
    published = backfill_log(spark, landed, log, master, f"{run}/log", "backfill-0")
    return D.tweet_decode(published).select(*TWEET_COLUMNS)


def end_to_end_serving(spark: SparkSession, tables_dir: str, cutoff=X.CUTOFF) -> DataFrame:
    """Publish statuses after the existing log, archive it and serve the merged views."""
    run, wh = _warehouse_with(spark, tables_dir, "end-to-end", TB.MASTER)
    landed = _topic(spark, tables_dir)
    # The new messages go to a folder of their own; the landed records are read where they are.
    published = publish_statuses(spark, _statuses(spark, tables_dir), f"{run}/log", "ingest-0")
    log = landed.unionByName(published)
    archive_log(wh, log, "batch")
    refresh_serving(wh, log, X.epoch_millis(cutoff))
    return wh.table(TB.SERVING_VIEW)
