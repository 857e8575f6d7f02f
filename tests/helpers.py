"""Small helpers shared by the tests."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tagstream.schemas import STATUS, TOPIC


def rows(df):
    """Rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(r) for r in df.collect())


def statuses_from_json(spark, lines):
    """Statuses parsed from JSON lines with the fixed status schema."""
    return spark.read.schema(STATUS).json(spark.sparkContext.parallelize(lines, 1))


def topic_from_values(spark, values, partition=0, start_ms=1_704_067_200_000, step_ms=1000):
    """Log records in one partition, offsets from 0, from JSON strings or raw bytes."""
    data = []
    for i, v in enumerate(values):
        if isinstance(v, str):
            v = v.encode("utf-8")
        data.append((None, bytearray(v) if v is not None else None, "status_feed", partition, i, start_ms + i * step_ms, 0))
    df = spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, ts long, timestampType int"
    )
    return df.select(
        "key", "value", "topic", "partition", "offset", F.timestamp_millis("ts").alias("timestamp"), "timestampType"
    ).select(*[f.name for f in TOPIC.fields])


def tweet_value(**fields):
    """A JSON tweet message with the given fields, in the fixed order where present."""
    order = ["tweet_id", "user_id", "user_name", "user_loc", "content", "hashtag", "created_date"]
    return json.dumps({k: fields[k] for k in order if k in fields}, ensure_ascii=False)
