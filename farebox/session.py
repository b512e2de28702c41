"""Spark session construction and shared-folder helpers.

Jobs cut long lineages with ``DataFrame.checkpoint()`` or by writing tables into
the folder the cluster names in ``spark.checkpoint.dir``.  The folder is read
from the session; :func:`build_session` sets one only when the caller supplies
it (tests pass a fresh scratch folder).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "farebox",
                  conf: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster-wide ``spark.checkpoint.dir`` always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a scratch folder, as all its tasks
    share one machine.  On a cluster there is no such fallback: if the setting
    is missing and ``required`` is true, this raises.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if value and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for an intermediate table."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, nothing
    above this point runs twice, and the plan that follows stays small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its store, which may be one that only Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
