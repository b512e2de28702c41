"""Jobs over the raw command log: validation, quarantine and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import checks, lateness
from farebox.session import stored
from farebox.sources import commands as cmd
from farebox.sources.tables import Tables


def validate_commands(spark: SparkSession, base: str) -> DataFrame:
    return cmd.validate_commands(Tables(spark, base).commands)


def quarantine_commands(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write invalid commands with their raw payload to ``out``; return the typed commands."""
    t = Tables(spark, base)
    cmd.write_quarantine(t.commands, out)
    return cmd.validate_commands(t.commands)


def typed_commands(t: Tables) -> DataFrame:
    """The validated command log, parsed and written once.

    Joins onto the parsing expressions themselves would take Spark minutes to plan.
    """
    return stored(cmd.validate_commands(t.commands), "typed-commands")


def check_references(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return checks.check_references(typed_commands(t), t.cards, t.routes, t.stations)


def check_open_trips(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return checks.check_open_trips(typed_commands(t), t.trips)


def estimated_trip_ends(spark: SparkSession, base: str) -> DataFrame:
    return checks.estimated_trip_ends(cmd.validate_commands(Tables(spark, base).commands))


def trip_reference_gaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return checks.trip_reference_gaps(t.trips, t.cards, t.routes, t.stations, t.fares)


def quarantine_trip_reference_gaps(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write trips with broken references to a quarantine table at ``out``; trips stay unchanged."""
    gaps = trip_reference_gaps(spark, base)
    gaps.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def assign_crew(spark: SparkSession, base: str) -> DataFrame:
    """Crew for valid start and complete commands."""
    t = Tables(spark, base)
    return crew_for(t, typed_commands(t))


def crew_for(t: Tables, typed: DataFrame) -> DataFrame:
    """Crew for the start and complete commands among ``typed``, drawn from the fleet records."""
    requests = typed.filter("valid AND kind IN ('start', 'complete')").select(
        "command_id", "route_id", "vehicle_id", "driver_id")
    return checks.assign_crew(requests, t.routes, t.vehicles, t.drivers)


def unsettled_commands(spark: SparkSession, base: str) -> DataFrame:
    """Commands of the log that a stream settlement drops because every copy arrived late."""
    return lateness.unsettled_commands(lateness.with_file_order(Tables(spark, base).commands))


def write_replay(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the unsettled commands to the replay folder ``out`` (one Parquet table)."""
    found = unsettled_commands(spark, base)
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
