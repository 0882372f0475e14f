"""Session settings and shared storage locations.

The audit is written as plain DataFrame transforms, so it runs on any
SparkSession.  ``build_session`` gives the settings the jobs are tuned for:
adaptive execution (runtime broadcast of small statistic tables, skew-join
splitting, partition coalescing), UTC timestamps and Arrow transfer for the
few pandas stages.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Local mode runs every task inside the driver JVM; on a cluster this is set by the launcher.
    # Python workers need the other half of the machine.
    "spark.driver.memory": "8g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hourscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the audit jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a shared file system folder and is taken
    as given.  Only when it is unset (local runs and tests) is a fresh local
    folder created and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="hourscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for a written stage."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def compile_small_methods(spark: SparkSession) -> None:
    """Let Spark split generated code that the JVM would refuse to compile.

    The JVM only interprets methods of more than 8000 bytes, which makes wide
    projections several times slower.  A limit set by the user stays.
    """
    if spark.conf.get(METHOD_LIMIT, "65535") == "65535":
        spark.conf.set(METHOD_LIMIT, "8000")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name on shared storage, removed with all it holds when the application ends."""
    path = scratch_path(spark, name)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(target)
    file_system.deleteOnExit(target)
    return path


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let queries run here remove their shuffle files as they end, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


#: For every running :func:`settled` of a thread, the folders of the stages stored in it.
_running = threading.local()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder (survives executor loss) and read it back.

    Compressed columns take a fraction of the disk of checkpointed rows, and
    later steps read only the columns they need.
    """
    spark = df.sparkSession
    path = shared_folder(spark, "stage")
    with shuffles_removed(spark):
        df.write.mode("overwrite").parquet(path)
    if getattr(_running, "stages", None):
        _running.stages[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, then remove the stages that were stored on the way to it.

    Nothing but the result may read a stage that ``build`` stores.
    """
    if not hasattr(_running, "stages"):
        _running.stages = []
    outer = _running.stages
    inner: list[str] = []
    _running.stages = [*outer, inner]
    try:
        df = build()
        _running.stages = outer
        result = cut_lineage(df)
    finally:
        _running.stages = outer
    spark = result.sparkSession
    for path in inner:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    return result


def ship_package(spark: SparkSession) -> None:
    """Make ``hourscope`` importable by Python workers on every executor (once per session).

    The package is zipped into a fresh temporary folder on the driver and
    added with ``addPyFile``, which distributes it to executors.
    """
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_hourscope_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="hourscope-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "hourscope"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="hourscope")
    sc.addPyFile(archive)
    sc._hourscope_shipped = True
