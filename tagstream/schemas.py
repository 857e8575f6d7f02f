"""Fixed schemas shared by every reader, writer and transform.

Nothing is inferred: statuses, log records, tweets and count views are always read and
parsed with these types, so a malformed input can never change a column's type.
"""

from pyspark.sql import types as T

#: A status as landed from the live feed: author, hashtag entities and an optional
#: retweeted original, nested as the feed delivers them.
STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]
            ),
        ),
        T.StructField("retweeted_status", T.StructType([T.StructField("text", T.StringType())])),
    ]
)

#: The flat tweet carried by every log message and stored in the master table.
TWEET = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_loc", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("created_date", T.LongType()),
    ]
)

TWEET_COLUMNS = [f.name for f in TWEET.fields]

#: Columns of the master table other than its key.
MASTER_VALUE_COLUMNS = TWEET_COLUMNS[1:]

#: A message-log record, with the same columns a Kafka source yields.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TOPIC_COLUMNS = [f.name for f in TOPIC.fields]

#: Position of a message in the log; unique per message.
POSITION = ["topic", "partition", "offset"]

#: A stored count view, keyed by hashtag.
VIEW = T.StructType(
    [
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

#: Rejected log messages with the reason they could not be archived.
REJECT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
