"""Scalar column functions for statuses, tweets and hashtag strings.

Every function returns a built-in Spark expression, so the work stays inside whole-stage
code generation and no row ever passes through Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.schemas import TWEET, TWEET_COLUMNS

#: The literal hashtag string that means "no tags"; it is dropped before lower-casing.
NULL_SENTINEL = "null"

#: Separator of the packed hashtag string.
TAG_SEPARATOR = ","


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def retweet_text(text="text", retweeted="retweeted_status") -> Column:
    """Text a tweet carries: the original's text for a retweet, else the status's own.

    The retweeted struct decides, not its text: a retweet whose original text is null
    carries null. Only one level is unwrapped.
    """
    retweeted = _col(retweeted)
    return F.when(retweeted.isNotNull(), retweeted.getField("text")).otherwise(_col(text))


def hashtag_pack(entities="entities") -> Column:
    """Entity texts joined by commas in list order, case and repeats kept.

    A null struct, null list or empty list gives ''. Null texts are skipped and empty
    texts stay as empty pieces, which is what ``concat_ws`` does over an array.
    """
    texts = _col(entities).getField("hashtags").getField("text")
    return F.concat_ws(TAG_SEPARATOR, F.coalesce(texts, F.array().cast("array<string>")))


def created_epoch_millis(ts="created_at") -> Column:
    """Milliseconds since the epoch, truncated toward negative infinity."""
    return F.unix_millis(_col(ts))


def valid_utf8_text(value="value") -> Column:
    """Message bytes as a string, or null when they are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def tweet_json(*cols) -> Column:
    """JSON object of the seven tweet fields in their fixed order, nulls written out."""
    names = cols or TWEET_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})


def hashtag_present(hashtag="hashtag") -> Column:
    """True when the raw packed string is present and not exactly the sentinel 'null'.

    The test is case-sensitive and sees the whole raw string, so 'NULL' and 'null,x'
    pass. Null gives false, never null, so it can be used as a filter or a guard.
    """
    h = _col(hashtag)
    return F.coalesce(h != F.lit(NULL_SENTINEL), F.lit(False))


def hashtag_lower(hashtag="hashtag") -> Column:
    """Locale-independent Unicode lower-casing; nothing is trimmed or normalised.

    Spark's plain ``lower`` follows the JVM's default locale for non-ASCII text (under a
    Turkish locale 'I' becomes a dotless 'ı'), so the text is lower-cased under the
    root-locale Unicode collation and then returned to byte-wise comparison, which keeps
    composed and decomposed accents apart.
    """
    rooted = F.collate(_col(hashtag), "UNICODE")
    return F.collate(F.lower(rooted), "UTF8_BINARY")


def hashtag_pieces(hashtag="hashtag") -> Column:
    """Pieces of the lower-cased string split at every comma, empty pieces included."""
    return F.split(hashtag_lower(hashtag), TAG_SEPARATOR, -1)


def hashtag_tokens(hashtag="hashtag") -> Column:
    """Array of hashtag tokens of a packed string, or null when it has none.

    Null or the exact sentinel 'null' gives no tokens; otherwise the string is
    lower-cased, split at every comma and empty pieces are dropped. The presence test is
    folded into the same expression so that a decoded value is parsed only once.
    """
    pieces = F.filter(hashtag_pieces(hashtag), lambda p: p != F.lit(""))
    return F.when(hashtag_present(hashtag), pieces)
