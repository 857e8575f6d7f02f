"""The archive over time: every version of a tweet, and what each serving cycle held."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.operators import tags as G
from tagstream.operators.counts import FIRST_MS, HORIZON, LAST_MS, REFRESH, duration_micros
from tagstream.schemas import MASTER_VALUE_COLUMNS


def archive_versions(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Each state that a tweet's archive row went through, with the time it held.

    ``current`` is the master table before the log and ``changes`` are master-mapped messages. A
    state is the row that a merge up to its time gives. ``version`` counts from 1; ``valid_from``
    is the log time that brought it, null for a row of ``current``, and ``valid_to`` that of the
    next one, null for the last. A message that changes nothing opens no version, and of those
    logged at one time only the state after all of them counts.
    """
    order = F.struct("partition", "offset")
    at_once = changes.groupBy("tweet_id", "timestamp").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in MASTER_VALUE_COLUMNS]
    )
    stored = current.select("tweet_id", F.lit(None).cast("timestamp").alias("timestamp"), *MASTER_VALUE_COLUMNS)
    tweet = Window.partitionBy("tweet_id").orderBy(F.col("timestamp").asc_nulls_first())
    so_far = tweet.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = stored.unionByName(at_once).select(
        "tweet_id", F.col("timestamp").alias("valid_from"), F.row_number().over(tweet).alias("nth"),
        F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in MASTER_VALUE_COLUMNS]).alias("state"),
    )
    tweet = Window.partitionBy("tweet_id").orderBy("nth")
    changed = states.withColumn("before", F.lag("state").over(tweet)).where("nth = 1 OR NOT state <=> before")
    return changed.select(
        "tweet_id", F.row_number().over(tweet).alias("version"), "state.*", "valid_from", F.lead("valid_from").over(tweet).alias("valid_to")
    )


def serving_cycles(versions: DataFrame, messages: DataFrame, every: str = REFRESH, horizon: str = HORIZON) -> DataFrame:
    """What was served in every cycle, from all versions of the archive in one pass.

    Cycles begin at multiples of ``every`` and cover the whole log. At a cycle's start,
    ``refreshed_at``, the batch view counts the tags of tweets created within ``horizon`` before
    it, as the archive then held them, and the realtime view starts from zero and counts all
    messages logged in the cycle. Both sides of a row belong to the same refresh.
    """
    period, reach = duration_micros(every), duration_micros(horizon)
    start = lambda micros: micros - F.pmod(micros, F.lit(period))
    logged = F.unix_micros("timestamp")
    first, last = messages.agg(F.min(start(logged)), F.max(start(logged))).first()
    if first is None:
        first, last = 1, 0
    created = F.when(F.col("created_date").between(FIRST_MS, LAST_MS), F.col("created_date") * 1000)
    begins = F.greatest(start(created) + period, start(F.unix_micros("valid_from")) + period, F.lit(first))
    ends = F.least(start(created + reach), start(F.unix_micros("valid_to")), F.lit(last))
    held = versions.where(created.isNotNull()).select("hashtag", begins.alias("begins"), ends.alias("ends")).where("begins <= ends")
    held = held.withColumn("at", F.explode(F.sequence("begins", "ends", F.lit(period))))
    sides = [
        G.table_tokens(held, "at").groupBy("at", "hashtag").agg(F.count(F.lit(1)).alias("batch_count"), F.lit(0).alias("realtime_count")),
        G.message_tokens(messages, "timestamp").groupBy(start(logged).alias("at"), "hashtag").agg(F.lit(0).alias("batch_count"), F.count(F.lit(1)).alias("realtime_count")),
    ]
    sums = sides[0].unionByName(sides[1]).groupBy("at", "hashtag").agg(*[F.sum(c).alias(c) for c in ("batch_count", "realtime_count")])
    return sums.select(
        F.timestamp_micros("at").alias("refreshed_at"), "hashtag", "batch_count", "realtime_count", (F.col("batch_count") + F.col("realtime_count")).alias("count")
    )


def leading_spells(leaders: DataFrame, every: str = REFRESH) -> DataFrame:
    """Unbroken stretches of refreshes at which a tag was among the leading ones.

    ``leaders`` has ``as_of``, ``hashtag``, ``count`` and ``rank`` of the leading tags at each refresh.
    """
    # Within a stretch, the refresh time grows in step with the row number.
    nth = F.row_number().over(Window.partitionBy("hashtag").orderBy("as_of")).cast("bigint")
    stretch = F.unix_micros("as_of") - nth * F.lit(duration_micros(every))
    return leaders.withColumn("stretch", stretch).groupBy("hashtag", "stretch").agg(
        F.min("as_of").alias("first_refresh"), F.max("as_of").alias("last_refresh"), F.count(F.lit(1)).alias("refreshes"),
        F.min("rank").alias("best_rank"), F.max("count").alias("peak_count"),
    ).drop("stretch")
