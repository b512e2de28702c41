"""Writers: JSON documents that keep nulls and nested lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_json(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with a ``json`` column: an object of ``columns`` where NULLs are written as null."""
    return df.withColumn("json", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines files, keeping NULL fields as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
