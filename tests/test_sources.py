import json
import os

from pyspark.sql import functions as F

from helpers import rows
from tagstream.operators import decode as D
from tagstream.operators import ingest as I
from tagstream.schemas import STATUS
from tagstream.sources import topic as TP
from tagstream.sources.files import read_table, status_source


def test_status_source_reads_json_lines_with_fixed_schema(spark, scratch):
    folder = f"{scratch}/landed"
    os.makedirs(folder)
    # Made-up landed statuses, including a field of the wrong type and an unknown key.
    lines = [
        {"id": 1, "created_at": "2024-01-01T00:00:00Z", "text": "a", "lang": "en", "user": {"id": 2, "name": "n"}, "extra": True},
        {"id": "x", "created_at": "2024-01-01T00:00:01Z", "text": "b", "lang": "en", "user": {"id": 3}},
    ]
    with open(f"{folder}/part-0.json", "w") as out:
        out.write("\n".join(json.dumps(line) for line in lines))
    df = status_source(spark, folder, fmt="json")
    assert df.schema == STATUS
    got = sorted((r.text, r.id) for r in df.collect())
    assert got == [("a", 1), ("b", None)]
    stream = status_source(spark, folder, streaming=True, fmt="json")
    assert stream.isStreaming and stream.schema == STATUS


def test_landed_parquet_streams_through_a_single_file(spark, sf0001, scratch):
    path = f"{sf0001}/tweet_topic.parquet"
    stream = TP.stream_topic(spark, path)
    query = stream.writeStream.format("memory").queryName("landed_log").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    assert rows(spark.table("landed_log")) == rows(read_table(spark, sf0001, "tweet_topic"))


def test_publish_then_subscribe_round_trip(spark, sf0001, scratch):
    statuses = read_table(spark, sf0001, "statuses")
    log = f"{scratch}/topic"
    TP.topic_publish(I.statuses_to_messages(statuses), log, "s1")
    stream = TP.stream_topic(spark, log, "folder")
    query = stream.writeStream.format("memory").queryName("published_log").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    decoded = D.tweet_decode(spark.table("published_log")).select("tweet_id", "hashtag", "created_date")
    expected = I.status_flatten(I.language_filter(statuses)).select("tweet_id", "hashtag", "created_date")
    assert rows(decoded) == rows(expected)
    assert spark.table("published_log").filter(F.col("key").isNotNull()).count() == 0


def test_settings_scale_with_input():
    from tagstream.session import settings_for

    small = settings_for(total_cores=8, input_bytes=1 << 20)
    large = settings_for(total_cores=8000, input_bytes=100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.session.timeZone"] == "UTC"
