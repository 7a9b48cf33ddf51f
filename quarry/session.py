"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (epoch seconds and UTC days are
# computed in the session zone), adaptive execution for runtime re-planning and
# skew splitting, and no console progress bars.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (streams, iterative loops,
    materialised layers) write below this folder.  On a cluster it must be set, to a
    path on a shared file system; a local session without it gets a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="quarry-shared-")
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    import uuid

    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """The same rows, stored in the shared checkpoint folder.

    Used before a plan is scanned several times (for example a join whose median
    is needed before the join's rows are emitted) and to cut the lineage of loops.
    Fails on a cluster whose session names no such folder.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, name: str):
    """The same rows, written as Parquet below the shared folder and read back.

    Serves as :func:`materialize` does, for large tables: files are compressed and
    later passes read only the columns they need.
    """
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by executors' Python workers (``addPyFile`` of a zip).

    Needed by jobs that run Python on executors (``mapInPandas``: workbook
    decoding, API fetching) when the package is not installed on the cluster;
    equivalent to ``spark-submit --py-files``.  Defaults to this package.
    Done once per Spark context and package.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    parent, name = os.path.split(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
