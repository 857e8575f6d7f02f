import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import rows, topic_from_values, tweet_value
from tagstream.operators import decode as D
from tagstream.operators.counts import epoch_hashtag_counts, sliding_hashtag_counts
from tagstream.operators.reports import late_message_report
from tagstream.schemas import TWEET
from tagstream.sources import tables as TB

DAY = 86_400_000


def _files(location, table):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{location}/{table}/**/*.parquet", recursive=True)}


def test_create_is_idempotent_and_drop_removes(spark, scratch):
    wh = TB.Warehouse(spark, "tagstream_case_tables", f"{scratch}/wh").create()
    wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("a", 1)], "hashtag string, count long"))
    wh.create()
    assert wh.table(TB.REALTIME_VIEW).count() == 1
    names = {t.name for t in spark.catalog.listTables(wh.database)}
    assert {TB.MASTER, TB.REALTIME_VIEW, TB.BATCH_VIEW, TB.SERVING_VIEW, TB.REJECTS} <= names
    wh.drop()
    assert not spark.catalog.databaseExists(wh.database)


def test_truncate_keeps_schema(spark, scratch):
    wh = TB.new_warehouse(spark, scratch)
    for _ in range(2):
        wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("a", 1), ("b", 2)], "hashtag string, count long"))
    wh.truncate(TB.REALTIME_VIEW)
    wh.create()  # as after a restart; no earlier version comes back
    view = wh.table(TB.REALTIME_VIEW)
    assert view.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in view.schema.fields] == [("hashtag", "string"), ("count", "bigint")]


def test_upsert_rewrites_only_touched_days(spark, scratch):
    wh = TB.new_warehouse(spark, scratch)
    stored = [(i, 1, "n", "l", "c", "t", d * DAY + i) for d in range(3) for i in range(d * 10, d * 10 + 5)]
    wh.load_master(spark.createDataFrame(stored, TWEET))
    before = _files(wh.location, TB.MASTER)
    # Touch one tweet of day 1 and add a tweet without a creation date.
    log = topic_from_values(spark, [tweet_value(tweet_id=11, content="new"), tweet_value(tweet_id=99, content="x")])
    wh.upsert_master(D.master_mapping(log))
    after = _files(wh.location, TB.MASTER)
    kept = {p for p in before if p in after and before[p] == after[p]}
    assert all("created_day=1" not in p for p in kept)
    assert any("created_day=0" in p for p in kept) and any("created_day=2" in p for p in kept)
    master = {r.tweet_id: r for r in wh.master().collect()}
    assert len(master) == 16 and master[11].content == "new" and master[11].created_date == DAY + 11
    assert master[99].created_date is None


def test_rejects_segments_replace_themselves(spark, scratch):
    wh = TB.new_warehouse(spark, scratch)
    log = topic_from_values(spark, [None, "junk", tweet_value(tweet_id=1)])
    for _ in range(2):
        wh.write_rejects(D.topic_rejects(log), "s1")
    wh.write_rejects(D.topic_rejects(log), "s2")
    counts = {r.segment: r["count"] for r in wh.table(TB.REJECTS).groupBy("segment").count().collect()}
    assert counts == {"s1": 2, "s2": 2}


def test_view_upsert_is_keyed(spark, scratch):
    wh = TB.new_warehouse(spark, scratch)
    wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("a", 1), ("b", 2)], "hashtag string, count long"))
    fresh = spark.createDataFrame([("a", 5), ("c", 1)], "hashtag string, count long")
    wh.upsert_view(TB.REALTIME_VIEW, fresh)
    wh.upsert_view(TB.REALTIME_VIEW, fresh)
    assert rows(wh.table(TB.REALTIME_VIEW)) == rows(
        spark.createDataFrame([("a", 5), ("b", 2), ("c", 1)], "hashtag string, count long")
    )
    assert wh.table(TB.REALTIME_VIEW).groupBy("hashtag").count().filter(F.col("count") > 1).count() == 0


def test_periodic_batch_refresh_uses_refresh_boundaries(spark, scratch):
    from tagstream.plans import jobs

    wh = TB.new_warehouse(spark, scratch)
    hour = 3_600_000
    log = topic_from_values(
        spark,
        [tweet_value(tweet_id=1, hashtag="a", created_date=3 * hour), tweet_value(tweet_id=3, hashtag="c", created_date=2 * hour), tweet_value(tweet_id=2, hashtag="b", created_date=5 * hour)],
    )
    # A made-up clock 20 minutes past 05:30 on the first day: the view is as of 05:30.
    jobs.keep_refreshing(wh, lambda: log, repeats=1, clock=lambda: (5.5 * hour + 20 * 60_000) / 1000)
    assert {r.hashtag: r["count"] for r in wh.table(TB.BATCH_VIEW).collect()} == {"a": 1, "b": 1}
    assert wh.master().count() == 3


def test_upsert_finds_tweets_stored_under_other_days(spark, scratch):
    stored = [
        (1, 1, "a", "x", "c", "t", 0 * DAY + 1),
        (2, 1, "b", "x", "c", "t", 1 * DAY + 2),
        (3, 1, "c", "x", "c", "t", None),
        (4, 1, "d", "x", "c", "t", 2 * DAY + 4),
    ]
    values = [
        tweet_value(tweet_id=1, content="new1", created_date=0 * DAY + 1),
        tweet_value(tweet_id=2, content="new2"),
        tweet_value(tweet_id=3, content="new3", created_date=3 * DAY),
        tweet_value(tweet_id=9, content="new9", created_date=5 * DAY),
    ]
    values.append(tweet_value(tweet_id=4, created_date=7 * DAY))
    wh = TB.new_warehouse(spark, scratch)
    wh.load_master(spark.createDataFrame(stored, TWEET))
    wh.upsert_master(D.master_mapping(topic_from_values(spark, values)))
    found = rows(wh.master())
    master = {r[0]: r for r in found}
    assert master[2][4] == "new2" and master[2][6] == DAY + 2
    assert master[3][6] == 3 * DAY and master[4][6] == 7 * DAY
    assert len(master) == len(found) == 5


def test_a_failed_write_keeps_the_stored_view(spark, scratch):
    wh = TB.new_warehouse(spark, scratch)
    view = "hashtag string, count long"
    wh.overwrite(TB.REALTIME_VIEW, spark.createDataFrame([("a", 1), ("b", 2)], view))
    broken = spark.range(3).select(F.lit("x").alias("hashtag"), F.raise_error(F.lit("made to fail")).cast("long").alias("count"))
    with pytest.raises(Exception, match="made to fail"):
        wh.overwrite(TB.REALTIME_VIEW, broken)
    stored = {r.hashtag: r["count"] for r in wh.table(TB.REALTIME_VIEW).collect()}
    assert stored == {"a": 1, "b": 2}


@pytest.mark.parametrize("created", [1_741_600_000_000_000_000, 2**63 - 1, -(2**63)])
def test_dates_beyond_any_calendar_are_stored_and_fall_in_no_window(spark, scratch, created):
    # The dates are made up: nanoseconds sent for milliseconds, and the ends of the type.
    log = topic_from_values(spark, [tweet_value(tweet_id=1, hashtag="a", created_date=created)])
    wh = TB.new_warehouse(spark, scratch)
    wh.upsert_master(D.master_mapping(log))
    assert [r.created_date for r in wh.master().collect()] == [created]
    tags = spark.createDataFrame([("a", created)], "hashtag string, created_date long")
    assert epoch_hashtag_counts(tags).count() == 0
    assert sliding_hashtag_counts(tags).count() == 0
    late_message_report(log).collect()


@pytest.mark.parametrize("value", ['{"tweet_id":1} x', '{"tweet_id":1}{"tweet_id":2}', '{"tweet_id":1}}', "{'tweet_id':1}", '{"tweet_id":1}]', '{"tweet_id":1}] x', '{"tweet_id":1}] }'])
def test_only_one_complete_object_is_a_tweet(spark, value):
    log = topic_from_values(spark, [value])
    assert [r.tweet_id for r in D.tweet_decode(log).collect()] == [None]
    assert [r.reason for r in D.topic_rejects(log).collect()] == [D.REASON_MALFORMED]


def test_closing_brackets_inside_an_object_are_fine(spark):
    values = ['{"tweet_id":1,"more":[{"a":1}]}', '{"tweet_id":2,"content":"}] x"}', ' {"tweet_id":3,"more":[{"a":[{}]} ]} ']
    assert [r.tweet_id for r in D.tweet_decode(topic_from_values(spark, values)).collect()] == [1, 2, 3]


def test_the_scan_for_changed_tweets_skips_other_ids(spark, scratch):
    wh = TB.new_warehouse(spark, scratch)
    wh.load_master(spark.createDataFrame([(i, 1, "n", "l", "c", "t", i) for i in (3, 10**15, 10**18, 10**18 + 5)], TWEET))
    ids = spark.createDataFrame([(3,), (10**18 + 5,), (10**18 + 9,)], "tweet_id long")
    near = wh.master().where(TB._id_ranges(ids))
    assert {r.tweet_id for r in near.collect()} == {3, 10**18 + 5}
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(tweet_id" in near._jdf.queryExecution().executedPlan().toString()
    wh.upsert_master(D.master_mapping(topic_from_values(spark, [tweet_value(tweet_id=3, content="old resend"), tweet_value(tweet_id=10**18 + 5, content="new")])))
    assert {r.tweet_id: r.content for r in wh.master().collect()} == {3: "old resend", 10**15: "c", 10**18: "c", 10**18 + 5: "new"}
