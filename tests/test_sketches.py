import random
from collections import Counter

from tagstream.operators import counts as C
from tagstream.operators import sketches as S


def _tokens(spark, n=60000, parts=12, seed=11):
    rng = random.Random(seed)
    # A skewed vocabulary: one tag holds a third of all tokens, then a long tail.
    tags = []
    for _ in range(n):
        u = rng.random()
        tags.append("hot" if u < 1 / 3 else f"t{int(rng.paretovariate(1.1)) % 5000}")
    return spark.createDataFrame([(t,) for t in tags], "hashtag string").repartition(parts), Counter(tags)


def test_approx_top_k_guarantees(spark):
    df, exact = _tokens(spark)
    n = sum(exact.values())
    got = S.approx_hashtag_top_k(df, 20, 0.001).collect()
    assert len(got) == 20
    ordered = sorted(exact.values(), reverse=True)
    c20 = ordered[19]
    slack = 0.001 * n
    for r in got:
        c = exact[r.hashtag]
        assert c <= r.approx_count <= c + slack
        assert c >= c20 - slack
    returned = {r.hashtag for r in got}
    for tag, c in exact.items():
        if c > c20 + slack:
            assert tag in returned
    assert sorted(r["rank"] for r in got) == list(range(1, 21))


def test_approx_top_k_few_tags(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "hashtag string")
    got = {r.hashtag: r.approx_count for r in S.approx_hashtag_top_k(df, 20).collect()}
    assert got == {"a": 2, "b": 1}


def test_distinct_estimates_within_bounds(spark):
    rng = random.Random(2)
    pairs = [(f"g{g}", rng.randint(0, 10 * g * g)) for g in range(1, 40) for _ in range(60 * g)]
    df = spark.createDataFrame(pairs, "hashtag string, user_id long")
    est = {r.hashtag: r.authors for r in S.approx_distinct_per_key(df, ["hashtag"], "user_id", "authors").collect()}
    exact = {}
    for g, u in pairs:
        exact.setdefault(g, set()).add(u)
    for g, users in exact.items():
        e, x = est[g], len(users)
        assert abs(e - x) <= (2 if x < 20 else 0.1 * x)


def test_exact_count_is_a_valid_summary_input(spark):
    df, exact = _tokens(spark, n=5000)
    counts = {r.hashtag: r["count"] for r in C.hashtag_count(df).collect()}
    assert counts == dict(exact)


def test_per_tag_authors_within_bounds_on_landed_log(spark, sf001):
    from pyspark.sql import functions as F

    from tagstream.plans import jobs

    tags = jobs.log_tokens(spark, sf001, "user_id")
    exact = {r.hashtag: r.n for r in tags.groupBy("hashtag").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.hashtag: r.authors for r in jobs.approx_distinct_authors_per_tag(spark, sf001).collect()}
    assert set(est) == set(exact)
    for tag, x in exact.items():
        assert abs(est[tag] - x) <= (2 if x < 20 else 0.1 * x)


def test_distinct_tags_per_window_within_bounds_on_landed_log(spark, sf001):
    from pyspark.sql import functions as F

    from tagstream.plans import jobs

    windows = jobs.epoch_hashtag_counts(spark, sf001)
    exact = {r.window_start: r.n for r in windows.groupBy("window_start").agg(F.count("*").alias("n")).collect()}
    est = {r.window_start: r.distinct_tags for r in jobs.approx_distinct_tags_per_window(spark, sf001).collect()}
    assert set(est) == set(exact)
    for w, x in exact.items():
        assert abs(est[w] - x) <= (2 if x < 20 else 0.1 * x)


def test_approx_top_k_on_landed_log(spark, sf001):
    from tagstream.plans import jobs

    exact = {r.hashtag: r["count"] for r in jobs.hashtag_count(spark, sf001).collect()}
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = jobs.approx_hashtag_top_k(spark, sf001).collect()
    assert len(got) == 20
    for r in got:
        assert exact[r.hashtag] <= r.approx_count <= exact[r.hashtag] + 0.001 * n
        assert exact[r.hashtag] >= c20 - 0.001 * n


def test_many_equal_tags_still_give_k_leaders(spark):
    tags = spark.range(40_000).selectExpr("concat('t', id) AS hashtag")
    got = S.approx_hashtag_top_k(tags, 20).collect()
    assert len({r.hashtag for r in got}) == 20 and {r.approx_count for r in got} == {1}
