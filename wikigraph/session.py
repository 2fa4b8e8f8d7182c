"""Session helpers: building a session, checkpoint and output folders.

Iterative jobs cut their lineage with reliable checkpoints.  The folder is
read from the session (``spark.checkpoint.dir`` or a directory set on the
SparkContext).  Only a local-mode session without one gets a fresh private
folder, so a cluster job never writes checkpoints to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "wikigraph.output.dir"


def build_session(master: str | None = None, app_name: str = "wikigraph",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Spark deletes a checkpoint once nothing refers to it any more.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if needed.

    Uses the SparkContext's directory, else ``spark.checkpoint.dir``.  A
    local-mode session with neither gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="wikigraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which the registered jobs write their text and tables.

    ``wikigraph.output.dir`` if set, else a folder beside the checkpoints.
    """
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/outputs"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, **values: str):
    """Run a block with other ``spark.sql`` settings, named without that prefix and with ``_`` for each dot."""
    names = {f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, in_place: bool = False) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data is persisted while the checkpoint is written so it is computed
    a single time.  With ``in_place`` the stored table keeps the partitioning
    of its last shuffle, so that a later join on the same keys needs no new
    exchange.  Spark only knows the partitioning of plans that don't adapt
    while they run, so such a table has ``spark.sql.shuffle.partitions`` parts.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    if in_place:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@contextmanager
def persisted(*frames: DataFrame):
    """Keep ``frames`` cached (memory, spilling to disk) for the duration of a block.

    For inputs that several actions of one job reuse, such as the parsed
    link table that every later step reads; a lost executor's blocks are
    recomputed from lineage.
    """
    for df in frames:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for df in frames:
            df.unpersist()
