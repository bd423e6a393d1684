"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive
# execution with skew handling, and the RocksDB state store for streams.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. When it is unset and
    the session runs in local mode (tests, a laptop), a fresh folder is made
    and registered as the checkpoint folder so that ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; return the shared folder."""
    base = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def materialize(df: DataFrame, **options: object) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the
    stored copy.

    Used where a multi-pass algorithm reads the same input several times:
    without it Spark recomputes the input's whole plan (scans and
    aggregations) for every read. One Spark job; unlike ``checkpoint()``,
    which computes an uncached plan twice, and later reads get Parquet
    column pruning and filter pushdown. Surviving a lost executor needs
    nothing more, because the copy lives on shared storage. ``options`` go to
    the Parquet writer.
    """
    path = f"{shared_dir(df.sparkSession)}/tillroll/stored/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared folder.

    ``fresh=True`` gives a new sub-folder per call, so concurrent or repeated
    runs never overwrite each other's files.
    """
    base = f"{shared_dir(spark)}/tillroll/{job}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, using the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library made in the same run (never an input)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


__all__ = ["build_session", "shared_dir", "ensure_checkpoint_dir", "materialize", "job_dir",
           "path_exists", "list_dirs", "delete_path"]
