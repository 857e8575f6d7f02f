"""Archive versions, serving cycles and reports built on the merged archive, against plain recounts."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows, topic_from_values, tweet_value
from tagstream.functions import hashtag_tokens
from tagstream.operators import decode as D
from tagstream.operators import history as H
from tagstream.operators import merge as M
from tagstream.operators import reports as R
from tagstream.plans import jobs
from tagstream.schemas import TWEET, TWEET_COLUMNS
from tagstream.sources import tables as TB
from tagstream.sources.files import read_table


def test_versions_follow_each_change(spark):
    stored = spark.createDataFrame([(1, 5, "n", "x", "c", "a", 0), (7, 5, "n", "x", "c", "a", 0)], TWEET)
    values = [
        tweet_value(tweet_id=1, user_loc="y"), tweet_value(tweet_id=1, user_loc="y", content=None), tweet_value(tweet_id=1, user_loc="x"),
        tweet_value(tweet_id=2), tweet_value(tweet_id=2, hashtag="b"), "junk",
    ]
    found = H.archive_versions(stored, D.master_mapping(topic_from_values(spark, values, start_ms=0))).collect()
    seconds = lambda t: None if t is None else int(t.timestamp())
    got = sorted((r.tweet_id, r.version, r.user_loc, r.hashtag, seconds(r.valid_from), seconds(r.valid_to)) for r in found)
    # The second message states nothing new, and the third brings an earlier state back.
    assert got == [
        (1, 1, "x", "a", None, 0), (1, 2, "y", "a", 0, 2), (1, 3, "x", "a", 2, None),
        (2, 1, None, None, 3, 4), (2, 2, None, "b", 4, None), (7, 1, "x", "a", None, None),
    ]


def test_messages_of_one_moment_open_one_version(spark):
    values = [tweet_value(tweet_id=1, hashtag="a"), tweet_value(tweet_id=1, hashtag="b"), tweet_value(tweet_id=1, user_loc="l")]
    log = topic_from_values(spark, values, step_ms=0)
    found = H.archive_versions(spark.createDataFrame([], TWEET), D.master_mapping(log)).collect()
    assert [(r.version, r.hashtag, r.user_loc) for r in found] == [(1, "b", "l")]


def test_versions_agree_with_the_merged_archive_at_any_time(spark, sf0001):
    log, master = read_table(spark, sf0001, "tweet_topic"), read_table(spark, sf0001, "master_dataset")
    versions = jobs.archive_versions(spark, sf0001).cache()
    assert rows(versions.where("valid_to IS NULL").select(*TWEET_COLUMNS)) == rows(M.master_upsert(master, D.master_mapping(log)))
    at = F.lit("2025-03-10 05:10:00").cast("timestamp")
    held = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") < at)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at)))
    assert rows(held.select(*TWEET_COLUMNS)) == rows(M.master_upsert(master, D.master_mapping(log.where(F.col("timestamp") < at))))


def test_each_cycle_serves_the_archive_of_its_refresh(spark, sf0001):
    log, master = read_table(spark, sf0001, "tweet_topic"), read_table(spark, sf0001, "master_dataset")
    served = jobs.serving_cycles(spark, sf0001).cache()
    total = {r.hashtag: r.n for r in served.groupBy("hashtag").agg(F.sum("realtime_count").alias("n")).where("n > 0").collect()}
    assert total == {r.hashtag: r["count"] for r in jobs.hashtag_count(spark, sf0001).collect()}
    for hour in (3, 7):
        at = 1_741_564_800 + hour * 3600 + 1800
        moment = F.timestamp_seconds(F.lit(at))
        archive = M.master_upsert(master, D.master_mapping(log.where(F.col("timestamp") < moment)))
        recent = archive.where(F.col("created_date").between((at - 3 * 3600) * 1000, at * 1000 - 1))
        expected = recent.select(F.explode(hashtag_tokens("hashtag")).alias("hashtag")).groupBy("hashtag").count()
        assert rows(served.where((F.col("refreshed_at") == moment) & (F.col("batch_count") > 0)).select("hashtag", "batch_count")) == rows(expected)


def test_spells_end_where_a_tag_is_not_among_the_leaders(spark):
    times = [(0, "a", 5, 1), (30, "a", 9, 2), (90, "a", 4, 1), (30, "b", 10, 1)]
    leaders = spark.createDataFrame(times, "minute long, hashtag string, count long, rank int").withColumn("as_of", F.timestamp_seconds(F.col("minute") * 60))
    got = {(r.hashtag, int(r.first_refresh.timestamp()) // 60, int(r.last_refresh.timestamp()) // 60, r.refreshes, r.best_rank, r.peak_count) for r in H.leading_spells(leaders).collect()}
    assert got == {("a", 0, 30, 2, 1, 9), ("a", 90, 90, 1, 1, 4), ("b", 30, 30, 1, 1, 10)}


def test_spells_over_the_landed_tables(spark, sf0001):
    spells = jobs.leading_spells(spark, sf0001).collect()
    assert all(1 <= s.best_rank <= 20 for s in spells)
    live = Counter()
    for s in spells:
        first, last = int(s.first_refresh.timestamp()), int(s.last_refresh.timestamp())
        assert s.refreshes == (last - first) // 1800 + 1
        live.update(range(first, last + 1, 1800))
    assert max(live.values()) <= 20


def test_groups_join_tags_over_chains_of_links(spark):
    tags = ["A,b", "a,B,b", "b,c", "c,b", "d", "d,e", "d", "D", "null", None, ""]
    tweets = spark.createDataFrame(list(enumerate(tags)), "tweet_id long, hashtag string")
    got = {r.hashtag: tuple(r)[1:] for r in R.hashtag_groups(tweets).collect()}
    used = {i: {t for t in text.lower().split(",") if t} for i, text in enumerate(tags) if text and text != "null"}
    of = lambda names: sum(bool(names & own) for own in used.values())
    # b shares half of its tweets with a and half with c, which never meet; e is in one of four with d.
    expected = {t: ("b", of({t}), 3, of({"a", "b", "c"})) for t in "abc"} | {t: (t, of({t}), 1, of({t})) for t in "de"}
    assert got == expected


def test_fields_and_forms_of_all_objects(spark):
    # Made-up messages of producers that drift from the schema.
    values = [
        tweet_value(tweet_id=1, user_id=2, hashtag="a"), '{"tweet_id":"1","Tweet_id":3,"more":[1],"content":{"a":1}}', '{"tweet_id":12345678901234567890}',
        '{"tweet_id":1.0,"user_id":1e3,"user_loc":null,"hashtag":true}', "junk", None, "[1]", '{"tweet_id":1}] }', "{}",
    ]
    expected = defaultdict(int)
    for value in (v for v in values[:4] + values[8:]):
        held = json.loads(value, parse_float=lambda x: ("number", x))
        for name in {*held, *TWEET_COLUMNS}:
            v = held.get(name, "absent") if name in held else None
            form = "absent" if name not in held else "null" if v is None else "boolean" if isinstance(v, bool) else "string" if isinstance(v, str) else (
                "integer" if isinstance(v, int) and abs(v) < 2**63 else "array" if isinstance(v, list) else "object" if isinstance(v, dict) else "number")
            expected[name, form] += 1
    found = R.topic_field_report(topic_from_values(spark, values)).collect()
    assert {(r.field, r.form): r.messages for r in found} == expected
    lost = {(r.field, r.form) for r in found if r.lost}
    assert lost == {("tweet_id", "string"), ("Tweet_id", "integer"), ("more", "array"), ("content", "object"), ("tweet_id", "number"), ("user_id", "number"), ("hashtag", "boolean")}


@pytest.mark.parametrize("notices_first", [True, False])
def test_removals_hold_whatever_the_log_sends_later(spark, scratch, notices_first):
    stored = [(i, i % 3, "n", "home", "c", "t", i * 86_400_000) for i in range(1, 7)]
    wh = TB.new_warehouse(spark, scratch)
    wh.load_master(spark.createDataFrame(stored, TWEET))
    notices = spark.createDataFrame([(2,), (2,), (99,)], "tweet_id long"), spark.createDataFrame([(1, 4), (1, 2), (None, 9)], "user_id long, up_to long")
    values = [tweet_value(tweet_id=2, user_loc="back"), tweet_value(tweet_id=4, user_loc="back"), tweet_value(tweet_id=99, content="x"), tweet_value(tweet_id=7, user_id=1, user_loc="new")]
    archive = lambda: jobs.archive_log(wh, topic_from_values(spark, values), "s")
    for step in (wh.remove, archive) if notices_first else (archive, wh.remove, archive):
        step(*notices) if step == wh.remove else step()
    assert {r.tweet_id: r.user_loc for r in wh.master().collect()} == {1: None, 3: "home", 4: None, 5: "home", 6: "home", 7: "new"}
