"""Column expressions: pure, JVM-side building blocks shared by batch and streaming."""

from tagstream.functions.columns import (
    created_epoch_millis,
    hashtag_lower,
    hashtag_pack,
    hashtag_present,
    hashtag_tokens,
    retweet_text,
    tweet_json,
    valid_utf8_text,
)

__all__ = [
    "created_epoch_millis",
    "hashtag_lower",
    "hashtag_pack",
    "hashtag_present",
    "hashtag_tokens",
    "retweet_text",
    "tweet_json",
    "valid_utf8_text",
]
