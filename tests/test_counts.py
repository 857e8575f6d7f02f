import random
from collections import Counter

from pyspark.sql import functions as F

from tagstream.operators import counts as C


def _tags(spark, pairs, parts=8):
    return spark.createDataFrame(pairs, "hashtag string, created_date long").repartition(parts)


def test_ranking_is_distributed_and_exact(spark):
    rng = random.Random(3)
    counts = [(f"t{i:04d}", rng.randint(1, 40)) for i in range(3000)]
    df = spark.createDataFrame(counts, "hashtag string, count long").repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = {r.hashtag: r["rank"] for r in C.hashtag_ranking(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(counts, key=lambda x: (-x[1], x[0].encode()))
    assert ranked == {h: i + 1 for i, (h, _) in enumerate(expected)}


def test_epoch_windows_and_law(spark):
    rng = random.Random(5)
    pairs = [(rng.choice("abcde"), rng.choice([None, rng.randint(-10**6, 10**7)])) for _ in range(500)]
    windows = C.epoch_hashtag_counts(_tags(spark, pairs))
    got = Counter()
    for r in windows.collect():
        start_ms = int(r.window_start.timestamp() * 1000)
        assert start_ms % 180000 == 0
        assert int(r.window_end.timestamp() * 1000) == start_ms + 180000
        got[(start_ms, r.hashtag)] += r["count"]
    expected = Counter((cd - cd % 180000, h) for h, cd in pairs if cd is not None)
    assert got == expected


def test_sliding_windows_match_brute_force(spark):
    rng = random.Random(9)
    pairs = [(rng.choice("xyz"), rng.randint(0, 8 * 3600 * 1000)) for _ in range(400)]
    got = {
        (int(r.window_start.timestamp() * 1000), r.hashtag): r["count"]
        for r in C.sliding_hashtag_counts(_tags(spark, pairs), "3 hours", "30 minutes").collect()
    }
    expected = Counter()
    for h, cd in pairs:
        for k in range(6):
            expected[((cd // 1800000 - k) * 1800000, h)] += 1
    assert got == dict(expected)


def test_period_counts_from_launch(spark):
    import datetime as dt

    launch = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
    base = int(launch.timestamp() * 1000)
    df = spark.createDataFrame(
        [("a", base - 1), ("a", base), ("a", base + 179999), ("b", base + 180000)], "hashtag string, ms long"
    ).withColumn("ts", F.timestamp_millis("ms"))
    got = {(int(r.period_start.timestamp() * 1000) - base, r.hashtag): r["count"] for r in C.period_counts(df, F.col("ts"), launch).collect()}
    assert got == {(0, "a"): 2, (180000, "b"): 1}


def test_window_top_k_per_window(spark):
    rows = [("w1", h, c) for h, c in [("a", 3), ("b", 3), ("c", 1)]] + [("w2", "d", 1)]
    df = spark.createDataFrame(rows, "window_start string, hashtag string, count long")
    got = sorted((r.window_start, r.hashtag, r["rank"]) for r in C.window_top_k(df, 2).collect())
    assert got == [("w1", "a", 1), ("w1", "b", 2), ("w2", "d", 1)]
