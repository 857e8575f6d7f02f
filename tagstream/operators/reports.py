"""Operational reports over the message log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions import hashtag_tokens
from tagstream.operators.components import connected_components
from tagstream.operators.decode import decode_fields, one_object
from tagstream.operators.tags import message_tokens
from tagstream.schemas import POSITION, TWEET
from tagstream.sources.files import materialize

#: Lag after which a message counts as late: the realtime reset period.
LATE_AFTER_MS = 180_000


def topic_positions(messages: DataFrame) -> DataFrame:
    """Per topic and partition: message count, offset and log-time range, next offset."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "topic",
            "partition",
            "messages",
            "first_offset",
            "last_offset",
            (F.col("last_offset") + 1).alias("next_offset"),
            "first_ts",
            "last_ts",
        )
    )


def late_message_report(messages: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Messages whose tweet was created more than ``late_after_ms`` before it was logged.

    ``lag_ms`` is null if it doesn't fit 64 bits.
    """
    decoded = decode_fields(messages, ["tweet_id", "created_date"], keep=(*POSITION, "timestamp"))
    logged = F.unix_millis("timestamp")
    lagged = decoded.withColumn("lag_ms", F.try_subtract(logged, F.col("created_date")))
    return lagged.filter(F.col("created_date") < logged - late_after_ms).select(
        *POSITION, "tweet_id", "created_date", "lag_ms"
    )


def topic_repeat_report(messages: DataFrame) -> DataFrame:
    """Tweets carried by two or more messages, with how many distinct values they had.

    Counting runs on ids alone; only messages of repeated tweets are joined back (Spark
    broadcasts the id list when it is small) to compare their value bytes, so the full
    log's values are never shuffled. The repeated ids are written once, as they feed
    two joins.
    """
    ids = decode_fields(messages, ["tweet_id"], keep=("timestamp", "value")).filter(F.col("tweet_id").isNotNull())
    repeated = materialize(
        ids.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("messages") >= 2)
    )
    values = (
        ids.select("tweet_id", "value")
        .join(repeated.select("tweet_id"), "tweet_id", "left_semi")
        .groupBy("tweet_id")
        .agg(F.count_distinct("value").alias("distinct_values"))
    )
    return repeated.join(values, "tweet_id").select(
        "tweet_id", "messages", "distinct_values", "first_ts", "last_ts"
    )


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Per topic, partition and reason: how many messages were set aside, and where."""
    return rejects.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def author_top_k(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most log messages, with their tag occurrences.

    Authors are decoded user ids; messages without one are left out. Ranks follow the
    message count descending, then the user id. Partial aggregation folds an automated
    account with a large share of all messages per task before the shuffle.
    """
    decoded = decode_fields(messages, ["user_id", "hashtag"]).select(
        "user_id", F.coalesce(F.size(hashtag_tokens("hashtag")), F.lit(0)).alias("tags")
    ).filter(F.col("user_id").isNotNull())
    per_author = decoded.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("tags").cast("bigint").alias("tag_occurrences")
    )
    order = [F.col("messages").desc(), F.col("user_id").asc()]
    top = per_author.orderBy(*order).limit(k)
    return top.select(
        "user_id", "messages", "tag_occurrences", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def late_tag_share(messages: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per tag, how many of its occurrences were logged more than ``late_after_ms`` after creation.

    Messages without a creation date are left out. A tag with a high share is undercounted
    by a speed layer that starts again from a cutoff.
    """
    tokens = message_tokens(messages, "created_date", "timestamp").filter(F.col("created_date").isNotNull())
    # The log time moves, not the creation date, which may be any 64-bit number.
    late = F.col("created_date") < F.unix_millis("timestamp") - late_after_ms
    counted = tokens.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(late).alias("late_occurrences")
    )
    return counted.withColumn("late_share", F.col("late_occurrences") / F.col("occurrences"))


def hashtag_pairs(tweets: DataFrame) -> DataFrame:
    """For every two tags that share a tweet: how many tweets hold both, and each of them.

    ``tweets`` has one row per tweet. A tag counts once for a tweet. Pairs are made inside
    each row, so a very frequent tag is folded by partial sums before any shuffle.
    """
    tags = tweets.select(F.array_sort(F.array_distinct(hashtag_tokens("hashtag"))).alias("tags")).filter(F.size("tags") > 0)
    # Each tag is paired with itself too, which counts the tag's own tweets in the same pass.
    pairs = F.flatten(
        F.transform("tags", lambda a, i: F.transform(
            F.slice("tags", i + 1, F.size("tags")), lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b"))
        ))
    )
    counted = materialize(tags.select(F.inline(pairs)).groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("tweets")))
    own = counted.filter("hashtag_a = hashtag_b")
    return (
        counted.filter("hashtag_a <> hashtag_b")
        .join(own.select("hashtag_a", F.col("tweets").alias("tweets_a")), "hashtag_a")
        .join(own.select("hashtag_b", F.col("tweets").alias("tweets_b")), "hashtag_b")
        .select("hashtag_a", "hashtag_b", "tweets", "tweets_a", "tweets_b")
    )


def reset_start_positions(messages: DataFrame, reset_at) -> DataFrame:
    """Per topic and partition, the first offset to read so that nothing logged from ``reset_at`` on is missed.

    A partition without such a message starts after its last one. ``messages`` is the
    number of messages from there on.
    """
    due = F.col("timestamp") >= F.lit(reset_at)
    starts = messages.groupBy("topic", "partition").agg(
        F.coalesce(F.min(F.when(due, F.col("offset"))), F.max("offset") + 1).alias("start_offset")
    )
    waiting = from_positions(messages, starts).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
    return starts.join(waiting, ["topic", "partition"], "left").fillna(0, ["messages"])


def from_positions(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """The messages, stored or streamed, at or after the ``start_offset`` of their partition.

    Messages of partitions that ``starts`` doesn't list are all kept, as they are new.
    """
    first = F.broadcast(starts.select("topic", "partition", "start_offset"))
    kept = messages.join(first, ["topic", "partition"], "left")
    return kept.filter("start_offset IS NULL OR offset >= start_offset").select(messages.columns)


def hashtag_groups(tweets: DataFrame) -> DataFrame:
    """Tags that people use for one subject, with the tweets of each tag and of its whole group.

    ``tweets`` has ``tweet_id``, once per row, and ``hashtag``. Two tags are linked when at least
    half of the tweets with either carry both; chains of links make a group, named by its tag
    with most tweets. A tag that a tweet repeats counts once for it.
    """
    used = tweets.select("tweet_id", F.explode(F.array_distinct(hashtag_tokens("hashtag"))).alias("hashtag"))
    own = used.groupBy("hashtag").agg(F.count(F.lit(1)).alias("tweets"))
    links = hashtag_pairs(tweets).where("3 * tweets >= tweets_a + tweets_b")
    linked = connected_components(links.select(F.col("hashtag_a").alias("a"), F.col("hashtag_b").alias("b")))
    linked = materialize(linked.select(F.col("node").alias("hashtag"), "component"))
    reached = used.join(linked, "hashtag").select("component", "tweet_id").distinct()
    reached = reached.groupBy("component").agg(F.count(F.lit(1)).alias("group_tweets"))
    tags = own.join(linked, "hashtag", "left")
    names = tags.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(-F.col("tweets"), "hashtag"))["hashtag"].alias("group_tag"), F.count(F.lit(1)).alias("group_tags")
    )
    return tags.join(names.join(reached, "component"), "component", "left").select(
        "hashtag",
        F.coalesce("group_tag", "hashtag").alias("group_tag"),
        "tweets",
        F.coalesce("group_tags", F.lit(1)).cast("bigint").alias("group_tags"),
        F.coalesce("group_tweets", "tweets").alias("group_tweets"),
    )


#: JSON forms that the fixed schema keeps, by tweet field.
_KEPT_FORMS = {f.name: "string" if f.dataType == T.StringType() else "integer" for f in TWEET.fields}


def topic_field_report(messages: DataFrame) -> DataFrame:
    """Which fields the log's JSON objects carry and in which form, and whether reading loses them.

    ``form`` is the JSON type of the value, ``integer`` for a whole number of 64 bits, or
    ``absent`` for a tweet field that an object lacks. Messages that are not one complete JSON
    object take no part.
    """
    is_object = one_object("value", T.StructType(TWEET.fields[:1]))[0].isNotNull()
    fields = F.map_entries(F.from_json(F.col("value").cast("string"), T.MapType(T.StringType(), T.VariantType())))
    kind = lambda value: F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    form = lambda kind: (
        F.when(kind == "VOID", "null").when(kind == "BIGINT", "integer").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number")
    )
    found = messages.where(is_object).select("timestamp", F.transform(fields, lambda f: F.struct(f["key"].alias("field"), form(kind(f["value"])).alias("form"))).alias("found"))
    known = F.array(*[F.lit(name) for name in _KEPT_FORMS])
    lacking = F.transform(F.array_except(known, F.col("found.field")), lambda name: F.struct(name.alias("field"), F.lit("absent").alias("form")))
    each = found.select("timestamp", F.inline(F.concat("found", lacking)))
    kept = F.create_map(*[F.lit(x) for pair in _KEPT_FORMS.items() for x in pair])
    lost = ~F.coalesce(F.col("form").isin("null", "absent") | (kept[F.col("field")] == F.col("form")), F.lit(False))
    return each.groupBy("field", "form").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    ).select("field", "form", lost.alias("lost"), "messages", "first_ts", "last_ts")
