"""Reports over hand-made tweets and log messages, with the expected rows written out."""

import datetime as dt
import json

from tagstream.operators import reports

NOW = dt.datetime(2025, 3, 10, 6, tzinfo=dt.timezone.utc)
NOW_MS = int(NOW.timestamp() * 1000)


def _log(spark, *rows):
    """Made-up messages from (partition, offset, minutes after six, tweet)."""
    made = [("t", p, o, NOW + dt.timedelta(minutes=m), bytearray(json.dumps(v).encode())) for p, o, m, v in rows]
    return spark.createDataFrame(made, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_late_share_counts_occurrences_beyond_the_delay(spark):
    dates = [NOW_MS - 180_000, NOW_MS - 180_001, NOW_MS + 5, -(2**63), 2**63 - 1, None]
    log = _log(spark, *((0, i, 0, {"hashtag": "A,a", "created_date": d}) for i, d in enumerate(dates)))
    assert [tuple(r) for r in reports.late_tag_share(log).collect()] == [("a", 10, 4, 0.4)]


def test_pairs_count_each_tweet_once_whatever_case_and_order(spark):
    tweets = spark.createDataFrame([("b,A,a",), ("a,B,c",), ("a",), ("null",), (None,), ("",)], "hashtag string")
    got = sorted(tuple(r) for r in reports.hashtag_pairs(tweets).collect())
    assert got == [("a", "b", 2, 3, 2), ("a", "c", 1, 3, 1), ("b", "c", 1, 2, 1)]


def test_reset_starts_before_every_due_message(spark):
    log = _log(spark, (0, 0, -2, {}), (0, 1, 0, {}), (0, 2, -1, {}), (0, 3, 4, {}), (1, 7, -9, {}))
    starts = reports.reset_start_positions(log, NOW)
    assert sorted(tuple(r) for r in starts.select("partition", "start_offset", "messages").collect()) == [(0, 1, 3), (1, 8, 0)]
    later = _log(spark, (0, 0, 0, {}), (0, 5, 0, {}), (1, 8, 0, {}), (2, 0, 0, {}))
    kept = reports.from_positions(later, starts)
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 5), (1, 8), (2, 0)]
