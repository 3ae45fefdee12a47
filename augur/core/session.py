"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str = "local[*]", shuffle_partitions: int = 8,
                app_name: str = "augur") -> SparkSession:
    """Return a session tuned for the library: AQE on, UI off, UTC clock.

    On a cluster, pass the cluster master and a partition count sized so that
    one shuffle partition holds roughly 128-256 MB.
    """
    session = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    ship_library(session)
    return session


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there. Only when the setting is absent
    (local runs and tests) is a fresh private folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = configured or tempfile.mkdtemp(prefix="augur-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for tables a job writes itself."""
    return os.path.join(checkpoint_dir(spark), name)


def new_version(spark: SparkSession, name: str) -> str:
    """A path below ``work_dir(spark, name)`` that no run has used; later ones sort last."""
    return os.path.join(work_dir(spark, name), f"{time.time_ns():020d}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to a new folder in the checkpoint folder and read them back,
    so that later steps, and retries after a lost executor, start from the files."""
    path = os.path.join(work_dir(df.sparkSession, name), uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_KEY = "augur.library.shipped"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Vectorised UDFs and ``mapInPandas`` functions refer to library helpers;
    the package is zipped and added with ``addPyFile`` so every executor can
    import it, on a local machine or a cluster alike.
    """
    if spark.conf.get(_SHIPPED_KEY, "") == "true":
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="augur-lib-"), "augur.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_KEY, "true")
