"""Every report with reference SQL gives the same rows as DuckDB over the same tables."""

import datetime
import os
from collections import Counter

import duckdb
import pytest

from tagstream.plans import jobs, streams
from tagstream.plans.oracles import oracle_queries

TABLES = ["statuses", "tweet_topic", "master_dataset", "realtime_view", "batch_view"]
ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    # A small copy of the tables with extra nulls, repeated rows and repeated keys.
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows")
    return folder


def _compare(spark, con, folder, name):
    job = getattr(jobs, name, None) or getattr(streams, name)
    df = job(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.sql(ORACLES[name])
    expected = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert list(df.columns) == list(rel.columns)
    assert got == expected


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_reference_sql(spark, sf001, duck, name):
    _compare(spark, duck, sf001, name)


ODD_CASES = ["tweet_decode", "topic_rejects", "hashtag_count", "master_upsert", "status_flatten", "topic_repeat_report", "serving_view_refresh", "hashtag_ranking"]
