"""Reading the landed tables and finding a shared place to write.

Every table is read with its fixed schema. Work that must be written (tables, logs,
stream checkpoints) goes under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives the loss of any executor.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tagstream.schemas import STATUS, TOPIC, TWEET, VIEW

#: Fixed schema of every table this library reads by name.
TABLE_SCHEMAS = {
    "statuses": STATUS,
    "tweet_topic": TOPIC,
    "master_dataset": TWEET,
    "realtime_view": VIEW,
    "batch_view": VIEW,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table read with its fixed schema, never inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for written state, from the session's ``spark.checkpoint.dir``.

    When the setting is absent on a local master, a private folder is created and set as
    the checkpoint directory. On a cluster the setting is required, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tagstream-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def remove_run_dir(spark: SparkSession, run_dir: str) -> None:
    """Delete a folder that the caller itself made in this run, with all that it holds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_dir)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_files(spark: SparkSession, schema, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """A file source as a stream with a fixed schema.

    File sources stream folders; a single landed file is streamed through a glob that
    matches only it.
    """
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**dict(options or {})).format(fmt).load(path)


def status_source(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", options=None) -> DataFrame:
    """Landed nested statuses (Parquet or JSON lines) with the fixed status schema."""
    if streaming:
        return stream_files(spark, STATUS, path, fmt, options)
    return spark.read.schema(STATUS).options(**dict(options or {})).format(fmt).load(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder under the work root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds several consumers whose answers must agree,
    and to cut long lineages; unlike a cache it survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
