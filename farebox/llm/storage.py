"""Reading tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from farebox.session import scratch_path, stored

__all__ = ["open_store", "scratch_path", "stored", "table"]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI lies in, and the path within it, for Python code in tasks."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
