import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows, statuses_from_json
from tagstream.operators import decode as D
from tagstream.operators import ingest as I
from tagstream.schemas import TWEET, TWEET_COLUMNS

STATUSES = [
    '{"id":1,"created_at":"2024-01-01T00:00:01Z","text":"hi #Spark #Data","lang":"en","user":{"id":10,"name":"u10","location":"Oslo"},"entities":{"hashtags":[{"text":"Spark"},{"text":"Data"}]}}',
    '{"id":2,"created_at":"2024-01-01T00:00:02Z","text":"RT long #A","lang":"en","user":{"id":11,"name":"u11","location":null},"entities":{"hashtags":[{"text":"A"}]},"retweeted_status":{"text":"long #A #B"}}',
    '{"id":3,"created_at":"2024-01-01T00:00:03Z","text":"plain","lang":"en","user":{"id":10,"name":"u10","location":"Oslo"},"entities":{"hashtags":[]}}',
    '{"id":4,"created_at":"2024-01-01T00:00:04Z","text":"hola","lang":"es","user":{"id":12,"name":"u12","location":null},"entities":{"hashtags":[]}}',
    '{"id":5,"created_at":"2024-01-01T00:00:05Z","text":"?","lang":null,"user":{"id":12,"name":"u12","location":null},"entities":{"hashtags":[]}}',
]

EXPECTED = [
    {"tweet_id": 1, "user_id": 10, "user_name": "u10", "user_loc": "Oslo", "content": "hi #Spark #Data", "hashtag": "Spark,Data", "created_date": 1704067201000},
    {"tweet_id": 2, "user_id": 11, "user_name": "u11", "user_loc": None, "content": "long #A #B", "hashtag": "A", "created_date": 1704067202000},
    {"tweet_id": 3, "user_id": 10, "user_name": "u10", "user_loc": "Oslo", "content": "plain", "hashtag": "", "created_date": 1704067203000},
]


def test_english_statuses_become_payloads(spark):
    statuses = statuses_from_json(spark, STATUSES)
    encoded = I.tweet_encode(I.status_flatten(I.language_filter(statuses)))
    got = sorted((json.loads(r.value) for r in encoded.collect()), key=lambda o: o["tweet_id"])
    assert got == EXPECTED
    # Keys appear in the fixed order and nulls are written out.
    first = encoded.filter("tweet_id = 2").first().value
    assert list(json.loads(first)) == TWEET_COLUMNS
    assert '"user_loc":null' in first


def test_language_filter_is_exact(spark):
    lines = [
        json.dumps({"id": i, "created_at": "2024-01-01T00:00:00Z", "text": "t", "lang": lang, "user": {"id": 1}})
        for i, lang in enumerate(["en", "EN", "en-GB", None, "und", "en"])
    ]
    kept = I.language_filter(statuses_from_json(spark, lines))
    assert sorted(r.id for r in kept.collect()) == [0, 5]


def test_flatten_edge_cases(spark):
    # Made-up statuses covering null structs, null and empty tag texts and a retweet
    # whose original text is null.
    lines = [
        '{"id":1,"created_at":"2024-01-01T00:00:00.999Z","text":"own","lang":"en","user":null,"entities":null}',
        '{"id":2,"created_at":"2024-01-01T00:00:00Z","text":"own","lang":"en","user":{"id":5},"entities":{"hashtags":null}}',
        '{"id":3,"created_at":"2024-01-01T00:00:00Z","text":"own","lang":"en","user":{"id":5},"entities":{"hashtags":[{"text":"a"},{"text":null},{"text":""},{"text":"b"},{"text":"a"}]}}',
        '{"id":4,"created_at":"2024-01-01T00:00:00Z","text":"own","lang":"en","user":{"id":5},"retweeted_status":{"text":null}}',
        '{"id":5,"created_at":"1969-12-31T23:59:59.9995Z","text":"  pad  ","lang":"en","user":{"id":5}}',
    ]
    flat = {r.tweet_id: r for r in I.status_flatten(statuses_from_json(spark, lines)).collect()}
    assert flat[1].user_id is None and flat[1].hashtag == "" and flat[1].created_date == 1704067200999
    assert flat[2].hashtag == ""
    assert flat[3].hashtag == "a,,b,a"
    assert flat[4].content is None
    assert flat[5].content == "  pad  " and flat[5].created_date == -1


def test_repeats_stay_repeated(spark):
    statuses = statuses_from_json(spark, [STATUSES[0], STATUSES[0]])
    assert I.tweet_encode(I.status_flatten(statuses)).count() == 2


_text = st.one_of(st.none(), st.text(max_size=30))
_long = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_long, _long, _text, _text, _text, _text, _long), min_size=1, max_size=8))
def test_encode_then_decode_is_identity(spark, tweets):
    df = spark.createDataFrame(tweets, TWEET)
    messages = I.tweet_encode(df).select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = D.tweet_decode(messages).select(*TWEET_COLUMNS)
    assert rows(decoded) == rows(df)


def test_encoded_messages_equal_compact_json_of_landed_statuses(spark, sf001):
    import datetime as dt
    from collections import Counter

    import pyarrow.parquet as pq

    from tagstream.plans import jobs

    got = Counter((r.tweet_id, r.value) for r in jobs.tweet_encode(spark, sf001).collect())
    expected = Counter()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for s in pq.read_table(f"{sf001}/statuses.parquet").to_pylist():
        if s["lang"] != "en":
            continue
        user = s["user"] or {}
        entities = s["entities"] or {}
        tags = entities.get("hashtags") or []
        tweet = {
            "tweet_id": s["id"],
            "user_id": user.get("id"),
            "user_name": user.get("name"),
            "user_loc": user.get("location"),
            "content": s["retweeted_status"]["text"] if s["retweeted_status"] is not None else s["text"],
            "hashtag": ",".join(t["text"] for t in tags if t["text"] is not None),
            "created_date": (s["created_at"] - epoch) // dt.timedelta(milliseconds=1),
        }
        expected[(s["id"], json.dumps(tweet, ensure_ascii=False, separators=(",", ":")))] += 1
    assert got == expected


def test_backfill_publishes_only_what_no_store_holds_and_only_once(spark, tmp_path):
    from tagstream.plans import jobs
    from tagstream.schemas import TOPIC

    statuses = statuses_from_json(spark, STATUSES + STATUSES[:1])
    log = spark.createDataFrame([], TOPIC)
    master = spark.createDataFrame([(3,)], "tweet_id long")
    first = jobs.backfill_log(spark, statuses, log, master, str(tmp_path / "log"), "a")
    assert sorted(r.tweet_id for r in D.decode_fields(first, ["tweet_id"]).collect()) == [1, 2]
    again = jobs.backfill_log(spark, statuses, first, master, str(tmp_path / "log"), "b")
    assert again.count() == 0 and first.count() == 2
