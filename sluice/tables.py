"""Access to the input tables and to the shared staging folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    With ``spread``, for small inputs that take long to parse, an input that yields fewer scan partitions than the cluster's
    default parallelism (a small file with one row group, say) is redistributed
    round-robin so the CPU-heavy parsing that follows uses every core. A large table
    already has more splits than cores and is read as it is.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster this must be a folder every executor can reach (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). Only a ``local`` master, where driver and
    executors share one machine, gets a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="sluice-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def staging_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and kept below the checkpoint folder as Parquet, which takes a
    fraction of the disk that a checkpoint of the same rows takes."""
    path = staging_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Operators that run Python inside tasks (HTML parsing, URL fetching, caller
    functions) need the package on every executor; this zips it and adds it with
    ``addPyFile``, the same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="sluice-pkg-"), "sluice"),
        "zip",
        root_dir=parent,
        base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def stream_path(source: str) -> str:
    """A path for a file stream source: folders as they are; a single local file as a
    glob matching exactly that file (file streams watch folders or globs)."""
    if os.path.isfile(source) and source:
        return source[:-1] + "[" + source[-1] + "]"
    return source


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for one streaming job that shares the cluster but not the caller's SQL
    settings. ``state_partitions`` fixes the number of state-store partitions of its
    stateful operators (recorded in the checkpoint on first start); by default the
    cluster's parallelism."""
    session = spark.newSession()
    # State that outgrows memory, such as the ids of all messages ever seen, stays on disk.
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    return session
