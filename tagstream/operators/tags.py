"""The tag stream: from packed hashtag strings to one row per hashtag occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions import hashtag_lower, hashtag_present, hashtag_tokens
from tagstream.operators.decode import decode_fields
from tagstream.schemas import POSITION, TWEET_COLUMNS


def decoded_hashtags(messages: DataFrame) -> DataFrame:
    """Log position and decoded raw hashtag string of every message."""
    return decode_fields(messages, ["hashtag"], keep=POSITION)


def hashtag_present_filter(df: DataFrame, column: str = "hashtag") -> DataFrame:
    """Keep rows whose raw packed string is present and not exactly 'null'."""
    return df.filter(hashtag_present(column))


def hashtag_lower_column(df: DataFrame, column: str = "hashtag") -> DataFrame:
    """Lower-case the packed hashtag string in place."""
    return df.withColumn(column, hashtag_lower(column))


def hashtag_explode(df: DataFrame, column: str = "hashtag") -> DataFrame:
    """One row per comma-separated piece with its 0-based ``pos``; empty pieces kept.

    The input is expected to be present and lower-cased already.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.posexplode(F.split(F.col(column), ",", -1)).alias("pos", column))


def empty_tag_filter(df: DataFrame, column: str = "hashtag") -> DataFrame:
    """Drop empty pieces; a piece of spaces only is a real tag and stays."""
    return df.filter(F.col(column) != F.lit(""))


def explode_tokens(df: DataFrame, column: str = "hashtag", keep=()) -> DataFrame:
    """One row per hashtag token of a packed column, carrying the ``keep`` columns.

    Presence test, lower-casing, splitting and the empty-piece filter run in one
    generator over one parse of the value.
    """
    return df.select(*keep, F.explode(hashtag_tokens(column)).alias("hashtag"))


def tweet_tags(messages: DataFrame) -> DataFrame:
    """Tag stream of the log: position, decoded created_date and one token per row."""
    decoded = decode_fields(messages, ["created_date", "hashtag"], keep=POSITION)
    return explode_tokens(decoded, "hashtag", keep=(*POSITION, "created_date"))


def message_tokens(messages: DataFrame, *fields: str) -> DataFrame:
    """Tokens of each message's hashtag with the named fields carried along.

    A field is a decoded tweet field or, failing that, a log column such as ``timestamp``.
    """
    keep = [f for f in fields if f not in set(TWEET_COLUMNS)]
    decoded = decode_fields(messages, [f for f in fields if f in set(TWEET_COLUMNS)] + ["hashtag"], keep=keep)
    return explode_tokens(decoded, "hashtag", keep=fields)


def table_tokens(tweets: DataFrame, *fields: str) -> DataFrame:
    """Tokens of flat tweet rows (a master table or decoded messages)."""
    return explode_tokens(tweets, "hashtag", keep=fields)


__all__ = [
    "decoded_hashtags",
    "empty_tag_filter",
    "explode_tokens",
    "hashtag_explode",
    "hashtag_lower_column",
    "hashtag_present_filter",
    "message_tokens",
    "table_tokens",
    "tweet_tags",
]
