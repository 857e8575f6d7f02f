import random

from pyspark.sql import functions as F

from helpers import rows, topic_from_values, tweet_value
from tagstream.operators import decode as D
from tagstream.operators import merge as M
from tagstream.schemas import TWEET, TWEET_COLUMNS

# Log of the upsert case: offset 3 has no tweet id and is rejected.
UPSERT_LOG = [
    tweet_value(tweet_id=1, user_loc="Oslo", content="v1"),
    tweet_value(tweet_id=2, user_loc=None, content="x"),
    tweet_value(tweet_id=1, user_loc=None, content="v2"),
    tweet_value(tweet_id=None, user_loc="Rome", content="y"),
]


def _empty_master(spark):
    return spark.createDataFrame([], TWEET)


def _view(df):
    return {r.tweet_id: (r.user_loc, r.content) for r in df.collect()}


def test_upsert_keeps_latest_non_null_per_column(spark):
    log = topic_from_values(spark, UPSERT_LOG)
    merged = M.master_upsert(_empty_master(spark), D.master_mapping(log))
    assert _view(merged) == {1: ("Oslo", "v2"), 2: (None, "x")}


def test_upsert_any_split_and_replay(spark):
    log = topic_from_values(spark, UPSERT_LOG)
    mapped = D.master_mapping(log)
    expected = rows(M.master_upsert(_empty_master(spark), mapped))
    for cut in range(5):
        first = M.master_upsert(_empty_master(spark), mapped.filter(F.col("offset") < cut))
        first = spark.createDataFrame(first.collect(), TWEET)
        second = M.master_upsert(first, mapped.filter(F.col("offset") >= cut))
        second = spark.createDataFrame(second.collect(), TWEET)
        assert rows(second) == expected
        replayed = M.master_upsert(second, mapped.filter(F.col("offset") >= cut))
        assert rows(replayed) == expected


def test_stored_values_rank_oldest_and_null_never_erases(spark):
    stored = spark.createDataFrame(
        [(1, 7, "old", "Paris", "stored", "x", 5), (3, 8, "kept", None, "c", "", 9)], TWEET
    )
    log = topic_from_values(spark, [tweet_value(tweet_id=1, user_id=None, user_name="new", content=None, hashtag="null")])
    merged = {r.tweet_id: r for r in M.master_upsert(stored, D.master_mapping(log)).collect()}
    assert tuple(merged[1]) == (1, 7, "new", "Paris", "stored", "null", 5)
    assert tuple(merged[3]) == (3, 8, "kept", None, "c", "", 9)


def test_upsert_matches_brute_force(spark):
    rng = random.Random(7)
    values = []
    for _ in range(200):
        tid = rng.randint(1, 30)
        fields = {"tweet_id": tid}
        for c in TWEET_COLUMNS[1:]:
            if rng.random() < 0.6:
                fields[c] = rng.randint(0, 5) if c in ("user_id", "created_date") else rng.choice(["a", "b", None, "null"])
        values.append(tweet_value(**fields))
    log = topic_from_values(spark, values)
    stored = spark.createDataFrame([(i, i, "s", "s", "s", "s", i) for i in range(20, 40)], TWEET)
    got = {r.tweet_id: tuple(r) for r in M.master_upsert(stored, D.master_mapping(log)).collect()}
    # Brute force: walk candidates oldest first, overwriting with non-null values.
    expected = {r.tweet_id: list(r) for r in stored.collect()}
    for r in D.master_mapping(log).orderBy("timestamp", "partition", "offset").collect():
        row = expected.setdefault(r.tweet_id, [r.tweet_id] + [None] * 6)
        for i, c in enumerate(TWEET_COLUMNS[1:], start=1):
            if r[c] is not None:
                row[i] = r[c]
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_view_upsert_replaces_and_keeps(spark):
    current = spark.createDataFrame([("a", 5), ("b", 2)], "hashtag string, count long")
    counts = spark.createDataFrame([("a", 1), ("c", 3)], "hashtag string, count long")
    assert rows(M.view_upsert(current, counts)) == rows(
        spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "hashtag string, count long")
    )


def test_serving_merge_adds_sides(spark):
    batch = spark.createDataFrame([("a", 5), ("b", 2)], "hashtag string, count long")
    realtime = spark.createDataFrame([("a", 1), ("A", 3)], "hashtag string, count long")
    merged = dict((r.hashtag, r["count"]) for r in M.serving_merge(batch, realtime).collect())
    assert merged == {"a": 6, "b": 2, "A": 3}
    sides = {r.hashtag: tuple(r)[1:] for r in M.serving_sides(batch, realtime).collect()}
    assert sides == {"a": (5, 1, 6), "b": (2, 0, 2), "A": (0, 3, 3)}
    found = {r.query: r["count"] for r in M.serving_lookup(spark, M.serving_merge(batch, realtime), ["A", "a", "zz"]).collect()}
    assert found == {"A": 6, "a": 6, "zz": 0}


def test_mapping_reads_fields_by_name(spark):
    log = topic_from_values(spark, ['{"id":5,"loc":"Oslo","user_loc":"ignored","hashtag":"a","extra":1}', '{"loc":"x"}'])
    mapped = D.master_mapping(log, {"tweet_id": "id", "user_loc": "loc"}).collect()
    assert [(r.tweet_id, r.user_loc, r.hashtag) for r in mapped] == [(5, "Oslo", "a")]
    assert D.master_mapping(log).count() == 0
