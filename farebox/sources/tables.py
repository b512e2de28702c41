"""Typed scans of the fare-card tables.

Every table is read with its declared schema (``farebox.schemas``), never
inferred, so a drifted file fails loudly instead of silently changing types.
Scans stay lazy: Catalyst pushes filters and column pruning into Parquet.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import SCHEMAS
from farebox.session import path_exists


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` stored under folder ``base`` with its declared schema.

    A table is either a single ``<name>.parquet`` file or a folder of that name
    (for example one written partitioned by date).
    """
    schema = SCHEMAS[name]
    path, folder = os.path.join(base, f"{name}.{fmt}"), os.path.join(base, name)
    if not path_exists(spark, path) and path_exists(spark, folder):
        path = folder
    return spark.read.schema(schema).format(fmt).load(path)


def read_jdbc(spark: SparkSession, url: str, name: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table from a relational database, split into ranges of an id column.

    The columns are cast to the declared schema so that downstream operators
    see the same types whatever the database reports.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazily opened catalog of the fare-card tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    locations = cached_property(lambda self: self.table("locations"))
    stations = cached_property(lambda self: self.table("stations"))
    routes = cached_property(lambda self: self.table("routes"))
    intermediate_stations = cached_property(lambda self: self.table("intermediate_stations"))
    fares = cached_property(lambda self: self.table("fares"))
    users = cached_property(lambda self: self.table("users"))
    cards = cached_property(lambda self: self.table("cards"))
    recharges = cached_property(lambda self: self.table("recharges"))
    trips = cached_property(lambda self: self.table("trips"))
    arrivals = cached_property(lambda self: self.table("arrivals"))
    alerts = cached_property(lambda self: self.table("alerts"))
    commands = cached_property(lambda self: self.table("commands"))
    vehicles = cached_property(lambda self: self.table("vehicles"))
    drivers = cached_property(lambda self: self.table("drivers"))
    request_log = cached_property(lambda self: self.table("request_log"))
