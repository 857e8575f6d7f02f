"""The message log: reading it in batch or as a stream, and publishing to it.

In production the log is a Kafka topic: Spark's Kafka source yields exactly the record
columns used here, and publishing writes keyless ``value`` records to it. A landed log is a
folder of Parquet files with the same columns (``fmt="parquet"``). Without a broker, messages
are appended to a folder as plain files (``fmt="folder"``), and a record's place is that of its
row in its file.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.schemas import TOPIC, TOPIC_COLUMNS
from tagstream.sources.files import stream_files

#: Name of the log that carries flat tweets.
TOPIC_NAME = "status_feed"

#: What a folder of appended messages stores; ``segment`` names the publish that wrote a row.
APPENDED = T.StructType([f for f in TOPIC.fields if f.name in ("key", "value", "timestamp")] + [T.StructField("segment", T.StringType())])


def _records(appended: DataFrame) -> DataFrame:
    """Appended messages as log records: each file is a partition, each row an offset."""
    return appended.select(
        "key",
        "value",
        F.lit(TOPIC_NAME).alias("topic"),
        (F.xxhash64("_metadata.file_path") % (1 << 31)).cast("int").alias("partition"),
        F.col("_metadata.row_index").alias("offset"),
        "timestamp",
        F.lit(0).alias("timestampType"),
    )


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """All records of a log, in batch, with the fixed record schema."""
    options = dict(options or {})
    if fmt == "kafka":
        return spark.read.format("kafka").options(**options).load().select(*TOPIC_COLUMNS)
    if fmt == "folder":
        return _records(spark.read.schema(APPENDED).parquet(path))
    return spark.read.schema(TOPIC).options(**options).format(fmt).load(path).select(*TOPIC_COLUMNS)


def stream_topic(
    spark: SparkSession, path: str, fmt: str = "parquet", options=None, files_per_batch=None, since: datetime | None = None
) -> DataFrame:
    """The log as a stream of records, with the fixed record schema.

    ``files_per_batch`` bounds each micro-batch of a file source. The stream starts at the
    beginning of the log or, with ``since``, at the first record logged at that time or later: a
    broker looks the place up, and of files only the row groups that reach so far are read.
    """
    options = dict(options or {})
    if fmt == "kafka":
        start = {"startingOffsets": "earliest"}
        if since is not None:
            start = {"startingTimestamp": str(int(since.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
        records = spark.readStream.format("kafka").options(**{**start, **options}).load().select(*TOPIC_COLUMNS)
    else:
        if files_per_batch:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        if fmt == "folder":
            records = _records(stream_files(spark, APPENDED, path, "parquet", options))
        else:
            records = stream_files(spark, TOPIC, path, fmt, options).select(*TOPIC_COLUMNS)
    return records if since is None else records.where(F.col("timestamp") >= F.lit(since))


def publish_to_folder(messages: DataFrame, log_dir: str, segment: str) -> None:
    """Append keyless messages to a folder, all with the time of the publish.

    A publish under the name of an earlier one replaces it, so that one that is run again adds no
    copies.
    """
    rows = messages.select("key", "value", F.current_timestamp().alias("timestamp"))
    rows.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/segment={segment}")


def publish_to_kafka(messages: DataFrame, topic: str, options) -> None:
    """Append keyless messages to a Kafka topic; the broker assigns offsets."""
    messages.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()


def topic_publish(messages: DataFrame, target: str, segment: str, fmt: str = "folder", options=None) -> None:
    """Append messages to the log at ``target``: a Kafka topic or a folder."""
    if fmt == "kafka":
        publish_to_kafka(messages, target, dict(options or {}))
    else:
        publish_to_folder(messages, target, segment)
