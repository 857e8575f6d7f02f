"""From landed nested statuses to the flat tweets and JSON messages of the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions import created_epoch_millis, hashtag_pack, retweet_text, tweet_json

#: Language code the speed layer keeps; the comparison is exact.
ENGLISH = "en"


def language_filter(statuses: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Keep statuses whose language equals ``lang`` exactly; null languages are dropped.

    A plain column predicate, so Spark pushes it into the Parquet scan.
    """
    return statuses.filter(F.col("lang") == F.lit(lang))


def status_flatten(statuses: DataFrame) -> DataFrame:
    """Project nested statuses to the seven flat tweet fields, one row per status."""
    return statuses.select(
        F.col("id").alias("tweet_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("user_loc"),
        retweet_text().alias("content"),
        hashtag_pack().alias("hashtag"),
        created_epoch_millis().alias("created_date"),
    )


def tweet_encode(tweets: DataFrame) -> DataFrame:
    """JSON message text of each flat tweet: ``(tweet_id, value)``, repeats kept."""
    return tweets.select("tweet_id", tweet_json().alias("value"))


def statuses_to_messages(statuses: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Keyless log messages, one per status in ``lang``: ``key`` null, ``value`` UTF-8 JSON."""
    tweets = status_flatten(language_filter(statuses, lang))
    return tweets.select(
        F.lit(None).cast("binary").alias("key"),
        tweet_json().cast("binary").alias("value"),
    )


def missing_statuses(statuses: DataFrame, stored_ids: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Statuses in ``lang`` whose id is not among ``stored_ids`` (a ``tweet_id`` column), once each."""
    ids = stored_ids.select("tweet_id")
    found = language_filter(statuses, lang).join(ids, F.col("id") == F.col("tweet_id"), "left_anti")
    return found.dropDuplicates(["id"])
