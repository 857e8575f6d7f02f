import glob
import os
import time
from datetime import datetime, timezone
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import rows, statuses_from_json, topic_from_values, tweet_value
from tagstream.operators import decode as D
from tagstream.operators import ingest as I
from tagstream.operators import merge as M
from tagstream.schemas import TWEET_COLUMNS
from tagstream.sources import tables as TB
from tagstream.sources import topic as TP
from tagstream.sources.files import read_table, status_source
from tagstream.streaming import jobs as SJ
from tagstream.streaming import tweets

ONCE = {"availableNow": True}
BASE_MS = 1_704_067_200_000

# Micro-batches of (hashtag, created_date); batch 4 holds a late row.
BATCHES = [
    [("A,b", 1000), ("a", 179999)],
    [("b,c", 180000), ("B", 200000)],
    [("c", 900000)],
    [("d", 910000)],
    [("a", 2000)],
]


def _write_batch(spark, folder, k, offset0):
    values = [tweet_value(tweet_id=offset0 + i, hashtag=h, created_date=cd) for i, (h, cd) in enumerate(BATCHES[k])]
    log = topic_from_values(spark, values, start_ms=BASE_MS + k * 60_000).withColumn("offset", F.col("offset") + offset0)
    log.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch-{k}")
    # Flatten into the watched folder so every batch is one new file.
    part = glob.glob(f"{folder}/batch-{k}/part-*.parquet")[0]
    os.rename(part, f"{folder}/log/{k:03d}.parquet")


def _feed(spark, scratch, upto, start=0):
    os.makedirs(f"{scratch}/log", exist_ok=True)
    offset = sum(len(b) for b in BATCHES[:start])
    for k in range(start, upto):
        _write_batch(spark, scratch, k, offset)
        offset += len(BATCHES[k])


def _warehouse(spark, scratch):
    return TB.new_warehouse(spark, scratch)


def _view(wh, table=TB.REALTIME_VIEW):
    return {r.hashtag: r["count"] for r in wh.table(table).collect()}


def _counts_once(spark, scratch, wh, checkpoint):
    stream = TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1)
    SJ.stream_hashtag_counts(stream, wh, checkpoint, on_batch=None, trigger=ONCE).awaitTermination()


def test_running_view_after_each_batch_and_resume(spark, scratch):
    wh = _warehouse(spark, scratch)
    expected = [
        {"a": 2, "b": 1},
        {"b": 3, "a": 2, "c": 1},
        {"b": 3, "a": 2, "c": 2},
        {"b": 3, "a": 2, "c": 2, "d": 1},
        {"a": 3, "b": 3, "c": 2, "d": 1},
    ]
    for k in range(len(BATCHES)):
        _feed(spark, scratch, k + 1, start=k)
        # Every pass restarts from the same checkpoint, so each is also a resume.
        _counts_once(spark, scratch, wh, f"{scratch}/ck")
        assert _view(wh) == expected[k]


def test_reset_counts_only_from_cutoff(spark, scratch):
    wh = _warehouse(spark, scratch)
    _feed(spark, scratch, 2)
    _counts_once(spark, scratch, wh, f"{scratch}/ck1")
    assert _view(wh) == {"b": 3, "a": 2, "c": 1}
    _feed(spark, scratch, 3, start=2)
    cutoff = datetime.fromtimestamp(BASE_MS / 1000 + 2 * 60, timezone.utc)
    query = SJ.stream_restart(
        None, wh, lambda since: TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1, since=since), f"{scratch}/ck2", cutoff, trigger=ONCE, on_batch=None
    )
    query.awaitTermination()
    assert _view(wh) == {"c": 1}


def test_window_counts_without_watermark(spark, scratch):
    wh = _warehouse(spark, scratch)
    _feed(spark, scratch, 2)
    stream = lambda: TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1)
    SJ.stream_window_counts(stream(), wh, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    _feed(spark, scratch, 5, start=2)
    SJ.stream_window_counts(stream(), wh, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    got = {(int(r.window_start.timestamp() * 1000), r.hashtag): r["count"] for r in wh.table(SJ.WINDOW_VIEW).collect()}
    assert got == {(0, "a"): 3, (0, "b"): 1, (180000, "b"): 2, (180000, "c"): 1, (900000, "c"): 1, (900000, "d"): 1}


def test_closed_windows_with_lateness_limit(spark, scratch):
    _feed(spark, scratch, 5)
    out = f"{scratch}/closed"
    stream = TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1)
    SJ.stream_closed_windows(stream, out, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    got = {(int(r.window_start.timestamp() * 1000), r.hashtag): r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (180000, "b"): 2, (180000, "c"): 1}


def _split_log(spark, sf, folder, pieces=4):
    """The landed log in log order, cut into ``pieces`` files of one folder."""
    log = read_table(spark, sf, "tweet_topic").orderBy("timestamp", "partition", "offset").collect()
    os.makedirs(folder, exist_ok=True)
    size = -(-len(log) // pieces)
    for i in range(pieces):
        chunk = spark.createDataFrame(log[i * size:(i + 1) * size], read_table(spark, sf, "tweet_topic").schema)
        chunk.coalesce(1).write.parquet(f"{folder}-tmp/{i}")
        os.rename(glob.glob(f"{folder}-tmp/{i}/part-*.parquet")[0], f"{folder}/{i:03d}.parquet")
    return len(log)


def _drop_last_commit(checkpoint):
    """Forget that the last micro-batch was committed, so a restart runs it again."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_archive_stream_equals_batch_for_splits_restart_and_replay(spark, sf0001, scratch):
    folder = f"{scratch}/log"
    _split_log(spark, sf0001, folder, pieces=4)
    wh = _warehouse(spark, scratch)
    wh.load_master(read_table(spark, sf0001, "master_dataset"))
    ck = f"{scratch}/ck"
    stream = lambda: TP.stream_topic(spark, folder, files_per_batch=1)
    SJ.stream_archive(stream(), wh, ck, trigger=ONCE).awaitTermination()
    expected = M.master_upsert(read_table(spark, sf0001, "master_dataset"), D.master_mapping(read_table(spark, sf0001, "tweet_topic")))
    assert rows(wh.master()) == rows(expected)
    # Replaying the last micro-batch changes nothing.
    _drop_last_commit(ck)
    SJ.stream_archive(stream(), wh, ck, trigger=ONCE).awaitTermination()
    assert rows(wh.master()) == rows(expected)
    rejects = wh.table(TB.REJECTS)
    assert rejects.count() == D.topic_rejects(read_table(spark, sf0001, "tweet_topic")).count()


def test_ingest_stream_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    statuses = read_table(spark, sf0001, "statuses").collect()
    folder = f"{scratch}/statuses"
    os.makedirs(folder)
    schema = read_table(spark, sf0001, "statuses").schema
    half = len(statuses) // 2
    for i, chunk in enumerate([statuses[:half], statuses[half:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
    os.rename(glob.glob(f"{scratch}/tmp0/part-*.parquet")[0], f"{folder}/000.parquet")
    log, ck = f"{scratch}/topic", f"{scratch}/ck"
    SJ.stream_ingest(status_source(spark, folder, streaming=True), log, ck, trigger=ONCE).awaitTermination()
    os.rename(glob.glob(f"{scratch}/tmp1/part-*.parquet")[0], f"{folder}/001.parquet")
    SJ.stream_ingest(status_source(spark, folder, streaming=True), log, ck, trigger=ONCE).awaitTermination()
    _drop_last_commit(ck)
    SJ.stream_ingest(status_source(spark, folder, streaming=True), log, ck, trigger=ONCE).awaitTermination()
    published = D.tweet_decode(TP.read_topic(spark, log, "folder")).select(*TWEET_COLUMNS)
    expected = I.status_flatten(I.language_filter(read_table(spark, sf0001, "statuses")))
    assert rows(published) == rows(expected)
    places = TP.read_topic(spark, log, "folder").select("partition", "offset")
    assert places.count() == places.distinct().count()


def test_update_mode_writes_changed_tags_only(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("a", 100), ("zz", 7)], "hashtag string, count long"))
    counts = lambda: {r.hashtag: r["count"] for r in wh.counts(TB.REALTIME_VIEW).collect()}
    stream = lambda: TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1)
    _feed(spark, scratch, 4)
    SJ.stream_hashtag_updates(stream(), wh, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    assert counts() == {"a": 2, "b": 3, "c": 2, "d": 1, "zz": 7}
    # The last batches touched one tag each, and each wrote one row.
    written = spark.read.parquet(wh._changes(TB.REALTIME_VIEW)).groupBy("batch").count()
    assert {r["batch"]: r["count"] for r in written.collect()} == {0: 2, 1: 2, 2: 1, 3: 1}
    _drop_last_commit(f"{scratch}/ck")
    _feed(spark, scratch, 5, start=4)
    SJ.stream_hashtag_updates(stream(), wh, f"{scratch}/ck", trigger=ONCE).awaitTermination()
    expected = {"a": 3, "b": 3, "c": 2, "d": 1, "zz": 7}
    assert counts() == expected
    # Another stream numbers its batches anew; what the first one stored stays.
    SJ.stream_hashtag_updates(stream(), wh, f"{scratch}/other", trigger=ONCE).awaitTermination()
    assert counts() == expected


def _tweets(spark, scratch, batches):
    """Log files, one per micro-batch, of (log second, tweet id, packed tags or None)."""
    os.makedirs(f"{scratch}/tweets", exist_ok=True)
    for k, batch in enumerate(batches):
        values = [tweet_value(tweet_id=i, hashtag=tags) for _, i, tags in batch]
        seconds = [F.when(F.col("offset") == n, F.lit(second)) for n, (second, _, _) in enumerate(batch)]
        log = topic_from_values(spark, values).withColumn("timestamp", F.timestamp_seconds(F.coalesce(*seconds)))
        log.withColumn("offset", F.col("offset") + 100 * k).coalesce(1).write.parquet(f"{scratch}/tmp-{k}")
        os.rename(glob.glob(f"{scratch}/tmp-{k}/part-*.parquet")[0], f"{scratch}/tweets/{k:03d}.parquet")


def test_each_tweet_counts_once_in_its_latest_form(spark, scratch, monkeypatch):
    monkeypatch.setattr(SJ, "FOLD_EVERY", 3)
    _tweets(spark, scratch, [
        [(10, 1, "A,b,a"), (11, 2, "b"), (12, 1, "A,b,a"), (13, None, "x")],
        [(20, 1, "c"), (21, 2, None)],  # a correction, and one that states no tags
        [(15, 1, "late"), (5, 3, "old"), (22, 4, "null")],  # read out of log order
        [(30, 2, ""), (31, 4, "d")],
    ])
    wh = _warehouse(spark, scratch)
    wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("stale", 9)], "hashtag string, count long"))
    for _ in range(2):
        stream = TP.stream_topic(spark, f"{scratch}/tweets", files_per_batch=1)
        SJ.stream_tweet_counts(stream, wh, f"{scratch}/ck", trigger=ONCE).awaitTermination()
        assert {r.hashtag: r["count"] for r in wh.counts(TB.REALTIME_VIEW).collect()} == {"c": 1, "old": 1, "d": 1}
        _drop_last_commit(f"{scratch}/ck")


def test_many_tweets_are_followed_in_one_call():
    held = SimpleNamespace(exists=False, get=None)
    held.update = lambda value: vars(held).update(exists=True, get=value)

    def follow(*rows):
        batch = pd.DataFrame(rows, columns=["tweet_id", "timestamp", "partition", "offset", "hashtag"])
        return {r.hashtag: r.change for out in tweets._follow((0,), iter([batch]), held) for r in out.itertuples()}

    assert follow((1, 10, 0, 1, "a"), (2, 10, 0, 2, "a"), (3, 10, 0, 3, "b"), (3, 9, 0, 9, "old")) == {"a": 2, "b": 1}
    assert follow((1, 11, 0, 4, "c"), (2, 11, 0, 5, "a"), (3, 8, 0, 1, "late")) == {"a": -1, "c": 1}
    assert follow((2, 11, 0, 5, "a")) == {}


def test_publishing_again_replaces_and_places_stay_unique(spark, scratch):
    lines = [
        '{"id":%d,"created_at":"2024-01-01T00:00:0%dZ","text":"t","lang":"en","user":{"id":1},"entities":{"hashtags":[{"text":"x"}]}}' % (i, i)
        for i in range(6)
    ]
    log = f"{scratch}/topic"
    for name in ("one", "two", "two"):
        TP.topic_publish(I.statuses_to_messages(statuses_from_json(spark, lines)), log, name)
    records = TP.read_topic(spark, log, "folder")
    assert records.count() == records.select("partition", "offset").distinct().count() == 12
    assert records.select("key").distinct().collect()[0].key is None


def test_a_later_start_reads_only_what_was_logged_since(spark, sf0001):
    since = datetime(2025, 3, 10, 6, tzinfo=timezone.utc)
    log = TP.stream_topic(spark, f"{sf0001}/tweet_topic.parquet", since=since)
    batch = read_table(spark, sf0001, "tweet_topic").where(F.col("timestamp") >= F.lit(since))
    assert log.isStreaming and "GreaterThanOrEqual(timestamp" in batch._jdf.queryExecution().executedPlan().toString()


def test_periodic_resets_count_what_is_logged_after_them(spark, scratch):
    wh = _warehouse(spark, scratch)
    _feed(spark, scratch, 5)
    wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("stale", 9)], "hashtag string, count long"))
    source = lambda since: TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1, since=since)
    query = SJ.keep_resetting(wh, source, f"{scratch}/ck", period_seconds=0.1, repeats=2)
    query.processAllAvailable()
    # The first records were logged in 2024, before any reset made now.
    assert _view(wh) == {}
    later = topic_from_values(spark, [tweet_value(tweet_id=1, hashtag="New,new")], start_ms=int(time.time() * 1000) + 2000)
    later.write.mode("append").parquet(f"{scratch}/log")
    time.sleep(3)
    query.processAllAvailable()
    query.stop()
    assert _view(wh) == {"new": 2}


def _split_at(spark, sf, folder, cuts):
    """The landed log in log order, cut at the given row positions into files."""
    table = read_table(spark, sf, "tweet_topic")
    log = table.orderBy("timestamp", "partition", "offset").collect()
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *cuts, len(log)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(log[a:b], table.schema).coalesce(1).write.parquet(f"{folder}-tmp/{i}")
        os.rename(glob.glob(f"{folder}-tmp/{i}/part-*.parquet")[0], f"{folder}/{i:03d}.parquet")


@pytest.mark.parametrize("cuts", [[1], [50, 51, 300], [10, 100, 200, 389]])
def test_stream_counts_equal_batch_counts_for_any_split(spark, sf0001, scratch, cuts):
    from tagstream.operators import counts as C
    from tagstream.operators import tags as G

    folder = f"{scratch}/log"
    _split_at(spark, sf0001, folder, cuts)
    wh = _warehouse(spark, scratch)
    stream = TP.stream_topic(spark, folder, files_per_batch=1)
    SJ.stream_hashtag_counts(stream, wh, f"{scratch}/ck", on_batch=None, trigger=ONCE).awaitTermination()
    expected = C.hashtag_count(G.message_tokens(read_table(spark, sf0001, "tweet_topic")))
    assert rows(wh.table(TB.REALTIME_VIEW)) == rows(expected)


def test_state_partitions_are_fixed_at_first_start(spark, scratch):
    wh = _warehouse(spark, scratch)
    _feed(spark, scratch, 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = TP.stream_topic(spark, f"{scratch}/log", files_per_batch=1)
    query = SJ.stream_hashtag_counts(stream, wh, f"{scratch}/ck", on_batch=None, trigger=ONCE, state_partitions=3)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert len(glob.glob(f"{scratch}/ck/state/0/[0-9]*")) == 3
    assert _view(wh) == {"a": 2, "b": 3, "c": 1}


def test_both_layers_share_one_cutoff(spark, scratch):
    from tagstream.plans import jobs, streams

    hour, log = 3600, f"{scratch}/log"
    # Made-up tweets, logged when they were created, before and after the refresh at 05:30 of the first day.
    times = [(4.0, "a"), (5.4, "a,b"), (5.5, "b"), (5.6, "c")]
    values = [tweet_value(tweet_id=i, hashtag=tags, created_date=int(h * hour * 1000)) for i, (h, tags) in enumerate(times)]
    logged = F.element_at(F.array(*[F.lit(int(h * hour)) for h, _ in times]), (F.col("offset") + 1).cast("int"))
    topic_from_values(spark, values).withColumn("timestamp", F.timestamp_seconds(logged)).write.parquet(log)
    wh = _warehouse(spark, scratch)
    between = lambda start, end: TP.read_topic(spark, log).where(F.col("timestamp") < F.lit(end))
    since = lambda start: TP.stream_topic(spark, log, since=start)
    query = streams.keep_serving(wh, between, since, f"{scratch}/ck", repeats=1, clock=lambda: 5.7 * hour)
    query.processAllAvailable()
    query.stop()
    assert wh.as_of(TB.BATCH_VIEW) == wh.as_of(TB.REALTIME_VIEW) == 5.5 * hour * 1000
    assert jobs.serve(wh)
    served = lambda: {r.hashtag: (r.batch_count, r.realtime_count) for r in wh.table(TB.SERVING_VIEW).collect()}
    assert served() == {"a": (2, 0), "b": (1, 1), "c": (0, 1)}
    # The batch view is a refresh ahead: what was served stays.
    jobs.refresh_batch_view(wh, 6 * hour * 1000)
    assert not jobs.serve(wh) and served() == {"a": (2, 0), "b": (1, 1), "c": (0, 1)}
