"""Plan shape: no cross joins, filters and column pruning reach the scan, Python only in settlement."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from farebox.operators.common import grouped_median
from farebox.plans import commands, reports
from farebox.sources.commands import validate_commands

REPORTS = [reports.trip_totals, reports.trips_by_locality, reports.revenue_by_locality, reports.active_user_count,
           reports.card_trips, reports.card_ledger, reports.detect_transfers, reports.station_details,
           reports.route_stations, reports.route_alerts, reports.next_arrivals, reports.fare_discrepancies,
           commands.check_references, commands.trip_reference_gaps, commands.assign_crew,
           reports.forecast_station_demand, reports.route_load_profile, reports.journey_summary,
           reports.station_boardings, reports.refresh_locality_totals]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_have_no_cross_joins_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.station_alerts(spark, sf001))
    assert "PushedFilters: [" in plan and "end_time" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    scan = _plan(reports.trip_totals(spark, sf001))
    schema = scan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "disembarking_time" in schema and "vehicle_id" not in schema and "card_id" not in schema


def test_journeys_read_and_deal_out_the_trips_once(spark, sf001):
    plan = _plan(reports.journey_summary(spark, sf001))
    assert plan.count("/trips.parquet") == 1 and plan.count("Exchange hashpartitioning(card_id") == 1 and "hashpartitioning(_card" not in plan


def test_journey_ids_are_not_dealt_out(spark, sf001):
    plan = _plan(reports.operator_clearing(spark, sf001))
    assert "transfer_group_id" not in plan.split("Exchange hashpartitioning(card_id", 1)[0]


def test_medians_deal_out_single_values_once(spark):
    rows = spark.range(100).selectExpr("id % 3 AS station", "id AS minutes")
    plan = _plan(grouped_median(rows, ["station"], F.col("minutes"), "median"))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_value", plan)) == 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(map(tuple, reports.detect_transfers(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, reports.detect_transfers(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_typing_commands_is_short_enough_to_be_compiled(spark, capsys):
    log = spark.range(3).selectExpr("id AS command_id", "TIMESTAMP_NTZ'2024-04-01 00:00:00' AS ts", "'recharge' || id AS kind",
                                    "concat('{\"card_id\": ', id, '}') AS payload")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only generated while the plan runs
    try:
        validate_commands(log).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods, many times slower
