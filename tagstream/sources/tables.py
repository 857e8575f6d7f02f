"""Stored tables: the master archive, the count views and the rejects.

The tables live in one catalog database. Parquet tables cannot be updated in place and
cannot be overwritten while they are read, so a rewrite whose rows read the table itself
is staged: the new rows are written to a staging table first, and the stored table is
then overwritten from it.
The master table is partitioned by creation day and bucketed by tweet id: an upsert
rewrites only the days that hold touched tweets, and its joins never shuffle the stored
rows.
"""

import threading
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.counts import FIRST_MS, LAST_MS
from tagstream.operators.merge import latest_values, without_removed
from tagstream.schemas import MASTER_VALUE_COLUMNS, REJECT, TWEET, TWEET_COLUMNS, VIEW, ddl
from tagstream.sources.files import materialize, path_exists, remove_run_dir

MASTER = "master_dataset"
REALTIME_VIEW = "realtime_view"
BATCH_VIEW = "batch_view"
SERVING_VIEW = "serving_view"
REJECTS = "rejects"
#: Removal notices, kept so that what the log sends later can't undo them.
DELETIONS, SCRUBS = "deletions", "scrubs"
#: What was served in each cycle.
CYCLES = "served_cycles"

_DAY_MS = 86_400_000
#: Marks the refresh in the name of a stored view's folder.
_AS_OF = "__as-of-"
#: Most ranges of tweet ids that a scan for changed tweets is limited to.
_RANGES = 64

#: Session setting that makes an overwrite replace only the partitions written.
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_LOCK = threading.Lock()

_SERVING_DDL = "hashtag string, batch_count bigint, realtime_count bigint, count bigint"


#: Partition of master rows without a creation date; far below any real day.
UNDATED_DAY = -(2**62)


def created_day(created_date="created_date"):
    """Creation day of a tweet as days since the epoch (UTC); the master partition key.

    Rows without a creation date, or with one outside years 1 to 9999, go to the
    ``UNDATED_DAY`` partition, so that junk dates can't make a partition each.
    """
    created = F.col(created_date)
    day = F.when(created.between(FIRST_MS, LAST_MS), F.floor(created / F.lit(_DAY_MS)).cast("bigint"))
    return F.coalesce(day, F.lit(UNDATED_DAY).cast("bigint"))


def _id_ranges(ids: DataFrame):
    """A condition on ``tweet_id`` that holds for all ``ids`` and few others.

    Ids grow with creation time, so the changes of a micro-batch lie close together, but for some
    old tweets. Parquet files and row groups that hold no id of any range are skipped unread.
    """
    first, last = ids.agg(F.min("tweet_id"), F.max("tweet_id")).first()
    if first is None:
        return F.lit(False)
    part = F.floor((F.col("tweet_id").cast("double") - first) / (float(last) - first + 1) * _RANGES)
    ranges = ids.groupBy(part.alias("part")).agg(F.min("tweet_id").alias("a"), F.max("tweet_id").alias("b")).collect()
    return reduce(Column.__or__, [F.col("tweet_id").between(r.a, r.b) for r in ranges])


class Warehouse:
    """The catalog database of one deployment, at a shared ``location``.

    The master table is partitioned by creation day and bucketed by tweet id into
    ``buckets`` buckets (by default the session's shuffle partitions when the table is
    created), so joins of changes against it shuffle only the changes.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, buckets=None):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._buckets = buckets
        self._written: dict[str, list[str]] = {}

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, recover: bool = True) -> "Warehouse":
        """Create the database, the master table, the views and rejects if absent.

        ``recover`` registers partitions that earlier sessions wrote at the location;
        a brand-new warehouse has none.
        """
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        buckets = self._buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(MASTER)} ({ddl(TWEET)}, created_day bigint) "
            f"USING parquet PARTITIONED BY (created_day) CLUSTERED BY (tweet_id) INTO {buckets} BUCKETS"
        )
        for view in (REALTIME_VIEW, BATCH_VIEW):
            sql(f"CREATE TABLE IF NOT EXISTS {self.name(view)} ({ddl(VIEW)}) USING parquet")
        sql(f"CREATE TABLE IF NOT EXISTS {self.name(SERVING_VIEW)} ({_SERVING_DDL}) USING parquet")
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(REJECTS)} ({ddl(REJECT)}, segment string) "
            "USING parquet PARTITIONED BY (segment)"
        )
        sql(f"CREATE TABLE IF NOT EXISTS {self.name(DELETIONS)} (tweet_id bigint) USING parquet")
        sql(f"CREATE TABLE IF NOT EXISTS {self.name(SCRUBS)} (user_id bigint, up_to bigint) USING parquet")
        if recover:
            for table in (MASTER, REJECTS):
                sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            for view in (REALTIME_VIEW, BATCH_VIEW, SERVING_VIEW):
                self._find_latest(view)
        return self

    def _find_latest(self, table: str) -> None:
        """Point a table at the last version that was written in full, if there is one."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.location}/{table}__*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        versions = sorted(f.getPath().getParent().toString() for f in found or [])
        if versions:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{versions[-1]}'")

    def drop(self) -> None:
        """Drop the database with its tables and their data."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def master_buckets(self) -> int:
        """Number of tweet-id buckets of the stored master table."""
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(MASTER)}").collect():
            if row.col_name == "Num Buckets":
                return int(row.data_type)
        raise RuntimeError(f"{self.name(MASTER)} is not bucketed")

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        # One task per bucket: each writes one file per creation day it holds.
        return rows.repartition(self.master_buckets(), "tweet_id")

    def master(self) -> DataFrame:
        """The master table's seven tweet columns."""
        return self.table(MASTER).select(*TWEET_COLUMNS)

    def master_created_between(self, start_ms: int, end_ms: int) -> DataFrame:
        """Master rows created in ``[start_ms, end_ms)``; other days are pruned unread."""
        days = F.col("created_day").between(start_ms // _DAY_MS, (end_ms - 1) // _DAY_MS)
        created = F.col("created_date")
        return self.table(MASTER).filter(days & (created >= start_ms) & (created < end_ms)).select(*TWEET_COLUMNS)

    def truncate(self, view: str, as_of_ms=None) -> None:
        """Empty a count view, keeping its schema.

        An empty version is stored, as any other would be, so that a later ``create`` finds it
        and not the rows of an earlier one.
        """
        self.overwrite(view, self.table(view).limit(0), as_of_ms)

    def _folder(self, view: str) -> str:
        """Where the stored version of a view lies."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(view)}")
        return described.where("col_name = 'Location'").first().data_type.rstrip("/")

    def as_of(self, view: str):
        """The refresh (epoch milliseconds) that a stored view belongs to, or None."""
        stamp = self._folder(view).rpartition(_AS_OF)
        return int(stamp[2]) if stamp[1] else None

    def _changes(self, view: str) -> str:
        """Folder of the counts appended since the view was last written in full.

        It belongs to that version: a new one starts without changes.
        """
        return f"{self._folder(view)}__changes"

    def append_counts(self, view: str, counts: DataFrame, batch: int) -> None:
        """Append new counts of some tags; writing the same batch again replaces it."""
        counts.select("hashtag", "count").write.mode("overwrite").parquet(f"{self._changes(view)}/batch={batch}")

    def counts(self, view: str, before=None) -> DataFrame:
        """A count view with its appended changes: each tag's latest count, without zeros.

        With ``before``, only changes of earlier batches count.
        """
        stored, changes = self.table(view).select("hashtag", "count"), self._changes(view)
        if not path_exists(self.spark, changes):
            return stored
        appended = self.spark.read.schema("hashtag string, count bigint, batch bigint").parquet(changes)
        if before is not None:
            appended = appended.where(F.col("batch") < before)
        rows = stored.withColumn("batch", F.lit(-1).cast("bigint")).unionByName(appended)
        return rows.groupBy("hashtag").agg(F.max_by("count", "batch").alias("count")).where("count <> 0")

    def fold(self, view: str, before=None) -> None:
        """Write a count view in full with its appended changes, which then start anew."""
        self.overwrite(view, self.counts(view, before))

    def _insert(self, table: str, rows: DataFrame, dynamic: bool) -> None:
        # The overwrite mode is a session setting, read from the session that runs the
        # write (inside a streaming micro-batch, the stream's own session). Writes hold
        # a lock while they change it, so concurrent writers cannot see each other's
        # mode.
        conf = rows.sparkSession.conf
        with _OVERWRITE_LOCK:
            before = conf.get(_OVERWRITE_MODE, "static")
            conf.set(_OVERWRITE_MODE, "dynamic" if dynamic else "static")
            try:
                rows.write.insertInto(self.name(table), overwrite=True)
            finally:
                conf.set(_OVERWRITE_MODE, before)
        # A write from a micro-batch's session leaves this session's cached file
        # listing of the table stale.
        self.spark.catalog.refreshTable(self.name(table))

    def _staged_insert(self, table: str, rows: DataFrame, dynamic: bool) -> None:
        """Overwrite ``table`` with ``rows``, through a staging table when they read it.

        Spark refuses, before touching any data, to overwrite a table that the same
        query reads; only then are the rows written to a staging table first.
        """
        try:
            self._insert(table, rows, dynamic)
            return
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("UNSUPPORTED_OVERWRITE"):
                raise
        staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
        rows.write.mode("overwrite").saveAsTable(self.name(staging))
        try:
            self._insert(table, self.table(staging), dynamic)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(staging)}")

    def overwrite(self, table: str, rows: DataFrame, as_of_ms=None) -> None:
        """Replace the rows of an unpartitioned table with ``rows``, which may read the table.

        The rows are written in full to a new folder before the table is switched to it, so
        a failed write leaves the stored rows as they were and readers always see one whole
        version. The version before the last is removed if this object wrote it. ``as_of_ms`` is the
        refresh that the rows belong to; it switches together with them.
        """
        folder = f"{self.location}/{table}__{time.time_ns():020d}" + (f"{_AS_OF}{as_of_ms}" if as_of_ms is not None else "")
        rows.select(*self.table(table).columns).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name(table))
        written = self._written.setdefault(table, [])
        written.append(folder)
        if len(written) > 2:
            old = written.pop(0)
            remove_run_dir(self.spark, old)
            remove_run_dir(self.spark, f"{old}__changes")

    def load_master(self, rows: DataFrame) -> None:
        """Replace the master table with flat tweet rows."""
        rows = rows.select(*TWEET_COLUMNS, created_day().alias("created_day"))
        self._staged_insert(MASTER, self._by_bucket(rows), dynamic=False)

    def upsert_master(self, changes: DataFrame) -> None:
        """Merge master-mapped messages into the stored master table.

        Per tweet id, each column takes the latest non-null value, stored rows ranking
        oldest. Only the creation days that hold a touched tweet, before or after the
        merge, are rewritten. A tweet may be stored under another day than its new messages
        say, so the ids of all days are looked up, but only the days that hold a changed
        tweet are read in full.
        """
        current = self.table(MASTER)
        # The merged changes are read several times below; staging them parses the log
        # once and keeps a retry from parsing it again.
        staged = f"{MASTER}__changes_{uuid.uuid4().hex[:8]}"
        latest_values(changes).write.mode("overwrite").saveAsTable(self.name(staged))
        try:
            self._upsert_from(current, self.table(staged))
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(staged)}")

    def remove(self, deletions: DataFrame, scrubs: DataFrame) -> None:
        """Honour removal notices for good: in the stored master table and in all later merges.

        See ``without_removed`` for the notices. Only creation days that hold a tweet concerned are
        rewritten.
        """
        for table, notices in ((DELETIONS, deletions.select("tweet_id")), (SCRUBS, scrubs.select("user_id", "up_to"))):
            notices.write.insertInto(self.name(table))
        deletions, scrubs, current = self.table(DELETIONS), self.table(SCRUBS), self.table(MASTER)
        concerned = current.select("created_day", "tweet_id").join(deletions, "tweet_id", "left_semi").select("created_day")
        concerned = concerned.unionByName(current.select("created_day", "user_id").join(scrubs, "user_id", "left_semi").select("created_day"))
        days = {r[0] for r in concerned.distinct().collect()}
        cleaned = materialize(without_removed(current.where(F.col("created_day").isin(sorted(days))), deletions, scrubs))
        left = {r[0] for r in cleaned.select("created_day").distinct().collect()}
        self._insert(MASTER, self._by_bucket(cleaned.select(*TWEET_COLUMNS, "created_day")), dynamic=True)
        self._drop_days(days - left)

    def _drop_days(self, days) -> None:
        for day in sorted(days):
            self.spark.sql(f"ALTER TABLE {self.name(MASTER)} DROP IF EXISTS PARTITION (created_day = {day})")
        if days:
            self.spark.catalog.refreshTable(self.name(MASTER))

    def _stored_rows(self, current: DataFrame, latest: DataFrame) -> DataFrame:
        """Stored rows of the changed tweet ids."""
        ids = latest.select("tweet_id")
        found = current.where(_id_ranges(ids)).select("tweet_id", "created_day").join(ids, "tweet_id", "left_semi")
        days = [r[0] for r in found.select("created_day").distinct().collect()]
        return current.filter(F.col("created_day").isin(days)).join(ids, "tweet_id", "left_semi")

    def _upsert_from(self, current: DataFrame, latest: DataFrame) -> None:
        stored = self._stored_rows(current, latest)
        new, old = latest.alias("n"), stored.alias("o")
        updated = new.join(old, F.col("n.tweet_id") == F.col("o.tweet_id"), "left").select(
            F.col("n.tweet_id").alias("tweet_id"),
            *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in MASTER_VALUE_COLUMNS],
            F.col("o.created_day").alias("old_day"),
            F.col("o.tweet_id").isNotNull().alias("stored"),
        )
        updated = updated.withColumn("created_day", created_day())
        deletions, scrubs = self.table(DELETIONS), self.table(SCRUBS)
        if not (deletions.isEmpty() and scrubs.isEmpty()):
            updated = without_removed(updated, deletions, scrubs)
        # The merged rows of touched tweets are staged: they feed both the choice of days
        # and the rewrite.
        staged = f"{MASTER}__merged_{uuid.uuid4().hex[:8]}"
        updated.write.mode("overwrite").saveAsTable(self.name(staged))
        try:
            updated = self.table(staged)
            # Touched days are few (the span of the changes), so they are taken to the
            # driver and become a partition filter that prunes every other day at
            # planning time.
            days, new_days = set(), set()
            for r in updated.select("created_day", "old_day", "stored").distinct().collect():
                days.add(r.created_day)
                new_days.add(r.created_day)
                if r.stored:
                    days.add(r.old_day)
            untouched = current.filter(F.col("created_day").isin(sorted(days))).join(
                updated.select("tweet_id"), "tweet_id", "left_anti"
            )
            # A dynamic overwrite replaces only the days it writes rows for, so a day
            # whose every tweet moved to another day is dropped explicitly afterwards.
            kept_days = {r[0] for r in untouched.select("created_day").distinct().collect()}
            emptied = days - new_days - kept_days
            rows = untouched.select(*TWEET_COLUMNS, "created_day").unionByName(
                updated.select(*TWEET_COLUMNS, "created_day")
            )
            self._staged_insert(MASTER, self._by_bucket(rows), dynamic=True)
            self._drop_days(emptied)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(staged)}")

    def upsert_view(self, table: str, counts: DataFrame, keys=("hashtag",), partition=None) -> None:
        """Write counts into a keyed view: they replace stored rows of the same key.

        With ``partition`` naming the view's partition column, only the partitions the
        new counts touch are read and rewritten.
        """
        current = self.table(table)
        if partition is None:
            kept = current.join(counts.select(*keys), list(keys), "left_anti")
            self.overwrite(table, kept.unionByName(counts.select(*current.columns)))
            return
        # The counts are read twice below, so unless they are cached (as a micro-batch
        # is) they are written once first. Touched partitions are few: the hours of one
        # micro-batch.
        if not counts.is_cached:
            counts = materialize(counts)
        touched = [r[0] for r in counts.select(partition).distinct().collect()]
        if not touched:
            return
        kept = current.filter(F.col(partition).isin(touched)).join(counts.select(*keys), list(keys), "left_anti")
        rows = kept.unionByName(counts.select(*current.columns))
        self._staged_insert(table, rows.select(*current.columns), dynamic=True)

    def write_rejects(self, rejects: DataFrame, segment: str) -> None:
        """Store rejected messages under ``segment``; writing it again replaces it."""
        rows = rejects.select(*[f.name for f in REJECT.fields]).withColumn("segment", F.lit(segment))
        self._insert(REJECTS, rows, dynamic=True)

    def create_keyed_view(self, table: str, columns_ddl: str, partition=None) -> None:
        """Create a further view table, e.g. windowed counts, if absent."""
        partitioned = f" PARTITIONED BY ({partition})" if partition else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet{partitioned}")
        if partition:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")


def new_warehouse(spark: SparkSession, run_dir: str, buckets=None) -> Warehouse:
    """A fresh, empty warehouse under a run folder, with a unique database name.

    Unless given, the master table gets one bucket per core of the cluster.
    """
    database = f"tagstream_{uuid.uuid4().hex[:12]}"
    buckets = buckets or spark.sparkContext.defaultParallelism
    return Warehouse(spark, database, f"{run_dir}/warehouse", buckets=buckets).create(recover=False)
