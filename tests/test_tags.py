from collections import Counter

from helpers import topic_from_values
from tagstream.operators import counts as C
from tagstream.operators import decode as D
from tagstream.operators import tags as G

# Payload to expected tokens; raw bytes stand for malformed messages.
CASES = [
    ('{"hashtag":"Spark,Data"}', ["spark", "data"]),
    ('{"hashtag":"a,A,a"}', ["a", "a", "a"]),
    ('{"hashtag":"null"}', []),
    ('{"hashtag":"NULL"}', ["null"]),
    ('{"hashtag":"null,x"}', ["null", "x"]),
    ('{"hashtag":null}', []),
    ('{"hashtag":""}', []),
    ('{"hashtag":",a,,b,"}', ["a", "b"]),
    ('{"hashtag":"a, b"}', ["a", " b"]),
    ('{"hashtag":"CAF\u00c9"}', ["caf\u00e9"]),
    ('{"hashtag":"Cafe\\u0301,caf\\u00e9"}', ["cafe\u0301", "caf\u00e9"]),
    ('{"content":"#x"}', []),
    ("not json", []),
    ('{"tweet_id":"x","hashtag":"a"}', ["a"]),
    ('{"tweet_id":1,"hashtag":"cut', []),
    (b'{"hashtag":"\xff\xfe"}', []),
    (None, []),
    ("", []),
]


def test_payload_tokens(spark):
    log = topic_from_values(spark, [v for v, _ in CASES])
    tags = G.tweet_tags(log).collect()
    by_offset = {}
    for r in tags:
        by_offset.setdefault(r.offset, []).append(r.hashtag)
    for i, (_, expected) in enumerate(CASES):
        assert sorted(by_offset.get(i, [])) == sorted(expected), CASES[i]


def test_explode_keeps_positions_and_empty_pieces(spark):
    log = topic_from_values(spark, ['{"hashtag":",A,"}', '{"hashtag":""}', '{"hashtag":"null"}'])
    present = G.hashtag_present_filter(G.decoded_hashtags(log))
    pieces = G.hashtag_explode(G.hashtag_lower_column(present)).collect()
    assert sorted((r.offset, r.pos, r.hashtag) for r in pieces) == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (1, 0, "")]
    kept = G.empty_tag_filter(G.hashtag_explode(G.hashtag_lower_column(present))).collect()
    assert [(r.offset, r.pos, r.hashtag) for r in kept] == [(0, 1, "a")]


def test_counts_are_occurrences_and_sum_to_tag_rows(spark):
    values = ['{"hashtag":"a,A"}', '{"hashtag":"a,A"}', '{"hashtag":"B"}', '{"hashtag":"null"}']
    log = topic_from_values(spark, values)
    counts = dict((r.hashtag, r["count"]) for r in C.hashtag_count(G.message_tokens(log)).collect())
    assert counts == {"a": 4, "b": 1}
    assert sum(counts.values()) == G.tweet_tags(log).count()


def test_reject_reasons(spark):
    values = [None, "", "not json", '{"tweet_id":1,', b'{"tweet_id":1,"x":"\xff"}', '{"tweet_id":"12"}', "{}", '{"tweet_id":1.5}', '{"tweet_id":99999999999999999999}', '{"tweet_id":7}', "[1]"]
    log = topic_from_values(spark, values)
    reasons = {r.offset: r.reason for r in D.topic_rejects(log).collect()}
    assert reasons == {
        0: "null value",
        1: "malformed",
        2: "malformed",
        3: "malformed",
        4: "malformed",
        5: "no tweet_id",
        6: "no tweet_id",
        7: "no tweet_id",
        8: "no tweet_id",
        10: "malformed",
    }
    accepted = D.master_mapping(log).count()
    assert accepted + len(reasons) == len(values)


def test_decode_keeps_fields_that_parse(spark):
    log = topic_from_values(spark, ['{"tweet_id":"x","user_id":5,"hashtag":"a","created_date":"2025"}'])
    r = D.tweet_decode(log).first()
    assert (r.tweet_id, r.user_id, r.hashtag, r.created_date) == (None, 5, "a", None)


def test_top_k_breaks_ties_by_code_point(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 2), ("z", 1), ("A", 2)], "hashtag string, count long")
    top = [(r.hashtag, r["rank"]) for r in C.hashtag_top_k(counts, 3).orderBy("rank").collect()]
    assert top == [("A", 1), ("a", 2), ("b", 3)]
    assert Counter(r.hashtag for r in C.hashtag_top_k(counts, 10).collect()) == Counter(["a", "b", "é", "z", "A"])


def test_lower_casing_ignores_the_jvm_locale(spark):
    from pyspark.sql import functions as F

    from tagstream.functions import hashtag_lower

    words = ["TITLE", "\u0130STANBUL", "\u039f\u0394\u039f\u03a3", "\u00c7AY", "Caf\u00e9", "Cafe\u0301"]
    df = spark.createDataFrame([(w,) for w in words], "h string")
    got = [r.l for r in df.select(hashtag_lower("h").alias("l")).collect()]
    assert got == [w.lower() for w in words]
    # Composed and decomposed forms stay different strings after lower-casing.
    assert df.select(hashtag_lower("h").alias("l")).distinct().count() == len(words)
    schema_type = df.select(hashtag_lower("h").alias("l")).schema["l"].dataType
    assert schema_type.simpleString() == "string"
    assert df.filter(hashtag_lower("h") == F.lit("caf\u00e9")).count() == 1


def test_text_fields_of_another_type_are_null(spark):
    values = [
        '{"tweet_id":1,"hashtag":123,"content":"c"}',
        '{"tweet_id":2,"hashtag":["a"],"user_name":true}',
        '{"tweet_id":3,"hashtag":{"a":1},"content":"null"}',
        '{"tweet_id":4,"hashtag":"123","user_loc":null}',
    ]
    decoded = D.tweet_decode(topic_from_values(spark, values)).orderBy("tweet_id").collect()
    assert [(r.hashtag, r.user_name, r.content) for r in decoded] == [
        (None, None, "c"), (None, None, None), (None, None, "null"), ("123", None, None)
    ]
