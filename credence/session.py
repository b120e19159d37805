"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming progress write to the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local-mode session without it gets a fresh
private folder, so tests and single-machine runs need no set-up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans adaptive at any size: AQE re-plans joins from
# runtime sizes, coalesces shuffle partitions to the advisory size (not to the
# core count, which only adds tiny tasks) and splits skewed ones.  Streaming
# state lies in RocksDB, so it may outgrow an executor's memory.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "credence",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the adaptive settings above, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and staged tables.

    Reads ``spark.checkpoint.dir`` from the session, or the folder already set
    on the Spark context.  When neither is set, a local-mode session gets a new
    private folder, kept on the context for later calls; a cluster session
    raises, because a machine-local folder would not survive the loss of an
    executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so that lost executors can be recovered"
            )
        root = tempfile.mkdtemp(prefix="credence-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint root and read back.

    Cuts the lineage: what follows reads the committed files, so a lost
    executor never recomputes ``df``, and several readers share one run of it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its own file system (HDFS, S3, local...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of each file at or below ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    states = []
    while found.hasNext():
        status = found.next()
        states.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(states)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath).close()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = [
    "SCALE_CONF",
    "build_session",
    "checkpoint_root",
    "new_work_dir",
    "staged",
    "path_exists",
    "list_files",
    "file_states",
    "create_marker",
    "local_path",
]
