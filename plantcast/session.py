"""Session helpers: a configured SparkSession and job output folders.

Job outputs and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def build_session(
    master: str = "local[*]",
    app_name: str = "plantcast",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and job outputs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantcast-ckpt-"))
    return sc.getCheckpointDir()


def workspace_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/plantcast/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of a path, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder in one file-system step (atomic on HDFS and local disks)."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def claim_path(spark: SparkSession, path: str) -> bool:
    """Creates an empty file that must not exist yet; of several callers one gets True."""
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getScheme() == "file":  # Hadoop checks and creates local files in two steps
        try:
            open(hpath.toUri().getPath(), "x").close()
        except FileExistsError:
            return False
        return True
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    return True


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files of a folder; empty when it does not exist."""
    fs, hpath = hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()] if fs.exists(hpath) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], Result]]) -> list[Result]:
    """Results of independent functions, in order, whose Spark jobs share the cluster at once.

    Meant for a few long chains of small jobs, such as boosting, which leave most cores idle.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def ship_by_value(*modules) -> None:
    """Send this package's functions to Python workers by value.

    Closures of ``mapInPandas`` jobs refer to functions of this package; registering
    it with Spark's pickler makes those closures self-contained, so workers need not
    have the package installed. Further modules (such as a caller's transport) can be
    passed too.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["plantcast"])
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
