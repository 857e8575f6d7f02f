"""Counting each tweet once on a stream: state of groups of tweets that sends out signed changes."""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagstream.operators.decode import decode_fields
from tagstream.operators.merge import LOG_ORDER
from tagstream.operators.tags import table_tokens

#: Tweets are dealt by id into so many groups, each with one state row, since calling Python for every tweet costs far more than the counting.
GROUPS = 1 << 14

_COLUMNS = ("tweet_id", *LOG_ORDER, "hashtag")
_STATE = "tweet_id array<long>, timestamp array<long>, partition array<int>, offset array<long>, hashtag array<string>"


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest packed tags of a group's tweets; where they change, take the old back and add the new."""
    latest = {tweet: tuple(message) for tweet, *message in zip(*state.get)} if state.exists else {}
    before = {}
    for batch in batches:
        for tweet, *message in zip(*(batch[c].tolist() for c in _COLUMNS)):
            known = latest.get(tweet)
            if known is None or tuple(message[:3]) > known[:3]:
                before.setdefault(tweet, known)
                latest[tweet] = tuple(message)
    if before:
        state.update((list(latest), *map(list, zip(*latest.values()))))
    changes = Counter(latest[tweet][3] for tweet in before)
    changes.subtract(known[3] for known in before.values() if known)
    changed = {tags: n for tags, n in changes.items() if n}
    if changed:
        yield pd.DataFrame({"hashtag": list(changed), "change": list(changed.values())})


def tweet_tag_changes(messages: DataFrame) -> DataFrame:
    """``(hashtag, change)``: how many tweets gain a tag less how many lose it, from a record stream; a tag may have several rows.

    A tweet has the tags of its latest message, in log order, that states any. A resend changes
    nothing, and a message that arrives out of order counts only if it is the latest. Messages
    without a tweet id are ignored.
    """
    order = [F.unix_micros("timestamp").alias("timestamp"), "partition", "offset"]
    stated = decode_fields(messages, ["tweet_id", "hashtag"], keep=LOG_ORDER).where("tweet_id IS NOT NULL AND hashtag IS NOT NULL")
    group = F.pmod(F.xxhash64("tweet_id"), F.lit(GROUPS)).alias("group")
    changes = stated.select(group, "tweet_id", *order, "hashtag").groupBy("group").applyInPandasWithState(
        _follow, "hashtag string, change int", _STATE, "update", GroupStateTimeout.NoTimeout
    )
    return table_tokens(changes, "change")
