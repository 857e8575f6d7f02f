"""Laws that tie the reports together, checked on the landed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tagstream.plans import defaults as X
from tagstream.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _counts(df, key="hashtag"):
    return {r[key]: r["count"] for r in df.collect()}


def test_window_counts_sum_to_totals(spark, sf001):
    totals = _counts(jobs.hashtag_count(spark, sf001))
    undated = _counts(jobs.tweet_tags(spark, sf001).filter(F.col("created_date").isNull()).groupBy("hashtag").count())
    windowed = _counts(jobs.epoch_hashtag_counts(spark, sf001).groupBy("hashtag").agg(F.sum("count").alias("count")))
    assert windowed == {t: c - undated.get(t, 0) for t, c in totals.items() if c - undated.get(t, 0)}


def test_history_window_equals_view_as_of(spark, sf001):
    as_of = dt.datetime(2025, 3, 10, 4, 30, tzinfo=dt.timezone.utc)
    history = jobs.batch_view_history(spark, sf001).filter(F.col("as_of") == F.lit(as_of))
    assert _counts(history) == _counts(jobs.batch_view_as_of(spark, sf001, as_of=as_of))


def test_counts_sum_to_tag_rows(spark, sf001):
    assert jobs.hashtag_count(spark, sf001).agg(F.sum("count")).first()[0] == jobs.tweet_tags(spark, sf001).count()


def test_ranking_agrees_with_top_k(spark, sf001):
    top = rows(jobs.hashtag_top_k(spark, sf001))
    ranked = rows(jobs.hashtag_ranking(spark, sf001).filter(F.col("rank") <= X.TOP_K))
    assert top == ranked


def test_serving_sides_add_up(spark, sf001):
    served = jobs.serving_view_refresh(spark, sf001)
    assert served.filter(F.col("count") != F.col("batch_count") + F.col("realtime_count")).count() == 0
    assert served.filter((F.col("batch_count") == 0) & (F.col("realtime_count") == 0)).count() == 0


def test_master_counts_each_tweet_once(spark, sf001):
    merged = jobs.master_upsert(spark, sf001)
    assert merged.count() == merged.select("tweet_id").distinct().count()


@pytest.mark.parametrize(
    "name",
    [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))],
)
def test_no_python_in_plans(spark, sf0001, name):
    import inspect

    job = getattr(jobs, name)
    if getattr(job, "__module__", None) != jobs.__name__ or list(inspect.signature(job).parameters)[:2] != ["spark", "tables_dir"]:
        pytest.skip("not a report")
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
