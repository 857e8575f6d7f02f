"""Decoding log messages, mapping them onto master rows and setting rejects aside."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions import valid_utf8_text
from tagstream.schemas import POSITION, TWEET, TWEET_COLUMNS

REASON_NULL = "null value"
REASON_MALFORMED = "malformed"
REASON_NO_ID = "no tweet_id"


#: Only standard JSON counts.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_object(value, schema: T.StructType):
    """An array with the struct of a value that is one complete JSON object, else with a null.

    The value is parsed once, as the only element of a list: text around the object, or a
    second one, breaks the list or makes it longer. Only a value with ``]`` after ``}`` could
    close that list itself, so it must also parse as a field of an object. Text fields are read
    with their JSON type, and one of another type than string is null.
    """
    text = valid_utf8_text(value)
    field_of = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v: struct<>, _bad: string>", {**STRICT, "columnNameOfCorruptRecord": "_bad"})
    closes = text.rlike(r"\}\s*\]") & field_of["_bad"].isNotNull()
    listed = F.when(~closes, F.concat(F.lit("["), text, F.lit("]")))
    texts = {f.name for f in schema.fields if f.dataType == T.StringType()}
    typed = T.StructType([T.StructField(f.name, T.VariantType() if f.name in texts else f.dataType) for f in schema.fields])
    parsed = F.from_json(listed, T.ArrayType(typed), STRICT)

    def field(found, name):
        read = found[0][name]
        if name in texts:
            read = F.when(F.schema_of_variant(read) == "STRING", F.try_variant_get(read, "$", "string"))
        return read.alias(name)

    def only(found):
        return F.when((F.size(found) == 1) & found[0].isNotNull(), F.struct(*[field(found, f.name) for f in schema.fields]))

    return F.transform(F.array(parsed), only)


def decode_fields(messages: DataFrame, fields=TWEET_COLUMNS, keep=()) -> DataFrame:
    """The named tweet fields of each message value, next to the ``keep`` log columns.

    The value is parsed once, with a schema of only the named fields. The parsed struct
    is unpacked by a generator, so that filters on decoded fields stay above the parse
    instead of being pushed below it as second copies of the parse.
    """
    schema = T.StructType([f for f in TWEET.fields if f.name in set(fields)])
    return messages.select(*keep, F.inline(one_object("value", schema)))


def tweet_decode(messages: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Parse each message value into the seven tweet fields, keyed by its log position.

    ``keep`` names further log columns to carry along.
    """
    return decode_fields(messages, TWEET_COLUMNS, keep=(*POSITION, *keep))


def master_mapping(messages: DataFrame, mapping=None) -> DataFrame:
    """Master rows taken by field name from decoded messages that carry a tweet id.

    ``mapping`` maps master columns to message fields when their names differ; columns
    it does not name read the field of the same name, and other message keys are
    ignored. Each row keeps its position and log time, which order the upsert.
    """
    fields = {column: (mapping or {}).get(column, column) for column in TWEET_COLUMNS}
    types = {f.name: f.dataType for f in TWEET.fields}
    message_fields = {}
    for column, field in fields.items():
        message_fields.setdefault(field, types[column])
    schema = T.StructType([T.StructField(name, kind) for name, kind in message_fields.items()])
    decoded = messages.select(*POSITION, "timestamp", F.inline(one_object("value", schema)))
    rows = decoded.select(*POSITION, "timestamp", *[F.col(f"`{f}`").alias(c) for c, f in fields.items()])
    return rows.filter(F.col("tweet_id").isNotNull())


def reject_reason(value="value", tweet_id="tweet_id"):
    """Why a message cannot be archived, or null when it can.

    Tested in order: a null value; bytes that are not one complete JSON object in UTF-8;
    a missing, null or non-64-bit-integer tweet id. The object test runs only for
    messages without an id, so accepted messages are parsed once.
    """
    any_object = one_object(value, T.StructType([T.StructField("tweet_id", T.StringType())]))
    return (
        F.when(F.col(value).isNull(), F.lit(REASON_NULL))
        .when(F.col(tweet_id).isNotNull(), F.lit(None))
        .when(any_object[0].isNull(), F.lit(REASON_MALFORMED))
        .otherwise(F.lit(REASON_NO_ID))
    )


def topic_rejects(messages: DataFrame) -> DataFrame:
    """Messages the archive cannot store, with their raw value, log time and reason."""
    decoded = decode_fields(messages, ["tweet_id"], keep=(*POSITION, "timestamp", "value"))
    return (
        decoded.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select(*POSITION, "timestamp", "value", "reason")
    )
