"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock for hour buckets and display labels,
# adaptive execution for partition coalescing and skewed-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced at run time towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "seatrack", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; hour labels and date formats depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Stream checkpoints and lineage-cutting tables go below it, so they survive the
    loss of any executor. When it is unset and the session runs in local mode --
    one machine, whose disk every task shares -- a new folder in the system
    temporary directory is named as the session's checkpoint folder. On a cluster
    an unset setting is an error: a machine-local folder would not be shared.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # a Connect session has no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seatrack-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/seatrack-{purpose}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`fresh_folder` named in this run, once nothing reads it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Spark removes the files once nothing refers to them if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
