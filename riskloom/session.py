"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI-safe arithmetic is written explicitly with try_*
# functions, timestamps are UTC, and adaptive execution re-plans joins and skewed shuffles.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # searches submit thousands of small jobs; keep the driver's job history bounded
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.ui.retainedTasks": "20000",
    "spark.sql.ui.retainedExecutions": "100",
}


def build_session(
    master: str | None = None,
    app_name: str = "riskloom",
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only when it is unset (a local run
    or a test) does the library make a folder of its own and register it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared folder; never reused."""
    root = checkpoint_root(spark)
    return f"{root}/riskloom-out/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage, so repeated
    fits re-read it instead of recomputing it, and a lost executor does not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run numpy code inside tasks.

    When the package is installed in the interpreter's site-packages it is assumed to be
    installed on the executors too, as a cluster deployment does. Otherwise (a checkout
    run in place) the package is zipped once per session and added with ``addPyFile``: Spark serves
    the archive from the driver to every worker, whatever storage the shared folder is on.
    """
    import os
    import sys
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir or pkg_dir.startswith(sys.prefix + os.sep + "lib"):
        _SHIPPED.add(id(sc))
        return
    target_dir = tempfile.mkdtemp(prefix="riskloom-lib-")
    archive = f"{target_dir}/riskloom.zip"
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
