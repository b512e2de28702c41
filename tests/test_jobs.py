"""Writing jobs: outputs land where promised and a rerun of the same batch changes nothing."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from farebox.operators import revenue
from farebox.plans import commands, reports
from farebox.sources.tables import Tables


def test_route_json_documents_keep_nulls_and_nesting(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "routes")
    docs = reports.write_route_details_json(spark, base, out)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(lines) == docs.count() == reports.route_details(spark, base).count()
    for doc in lines:
        assert set(doc) == {"route_code", "route_name", "route_type", "stations"}
        for stop in doc["stations"]:
            assert set(stop) == {"sequence", "station_code", "station_name", "station_type"}
    assert any(s["station_code"] is None for d in lines for s in d["stations"])


def test_refresh_equals_full_recompute(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    t = Tables(spark, base)
    refreshed = reports.refresh_locality_totals(spark, base, tempfile.mkdtemp(prefix="refresh-test-"))
    full = revenue.trips_by_locality(t.trips, t.fares, t.stations, t.locations)
    assert refreshed.collect() == full.collect()


def test_quarantine_and_replay_folders(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="quarantine-test-")
    typed = commands.quarantine_commands(spark, base, os.path.join(work, "q"))
    bad = spark.read.parquet(os.path.join(work, "q"))
    assert bad.count() == typed.filter(~F.col("valid")).count() > 0
    assert set(bad.columns) >= {"command_id", "ts", "kind", "payload"}
    replay = commands.write_replay(spark, base, os.path.join(work, "replay"))
    assert replay.count() == commands.unsettled_commands(spark, base).count()
    gaps = commands.quarantine_trip_reference_gaps(spark, base, os.path.join(work, "gaps"))
    assert gaps.count() == commands.trip_reference_gaps(spark, base).count()


def test_card_documents_hold_newest_entries_and_are_found_by_card(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "cards")
    reports.write_card_documents(spark, base, out)
    t = Tables(spark, base)
    assert spark.read.parquet(out).count() == t.cards.count()
    busiest = t.trips.join(t.cards, "card_id", "left_semi").groupBy("card_id").count().orderBy(F.desc("count"), "card_id").first().card_id
    found = reports.card_document(spark, out, busiest)
    assert f"EqualTo(card_id,{busiest})" in found._jdf.queryExecution().toString()
    doc = json.loads(found.first().json)
    newest = t.trips.filter(F.col("card_id") == busiest).orderBy(F.desc("boarding_time"), F.desc("trip_id")).limit(10).collect()
    assert [x["trip_id"] for x in doc["trips"]] == [r.trip_id for r in newest]
    assert [x["boarding_time"] for x in doc["trips"]] == [r.boarding_time.isoformat() for r in newest]
    assert set(doc) == {"card_id", "balance", "last_used_date", "status", "history", "trips"}
    assert reports.card_document(spark, out, -1).collect() == []


def test_station_documents_hold_alerts_and_arrivals_in_order(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "stations")
    reports.write_station_documents(spark, base, out)
    pages = {r.station_id: json.loads(r.json) for r in reports.station_documents(spark, base).collect()}
    details = {r.station_id: r.asDict(recursive=True) for r in reports.station_details(spark, base).collect()}
    iso = lambda row: {k: v.isoformat() if hasattr(v, "isoformat") else v for k, v in row.asDict().items()}
    alerts = [iso(r) for r in reports.station_alerts(spark, base).collect()]
    arrivals = [iso(r) for r in reports.next_arrivals(spark, base).orderBy("position").collect()]
    assert set(pages) == set(details)
    for station, page in pages.items():
        want = details[station]
        del want["station_id"]
        assert page == want | {"label": f"{want['station_name']} ({want['station_code']})",
                               "alerts": [a for a in alerts if a["station_id"] == station],
                               "arrivals": [{k: v for k, v in a.items() if k != "position"} for a in arrivals if a["station_id"] == station]}
    code = page["station_code"]
    assert json.loads(reports.station_document(spark, out, code).first().json)["station_code"] == code


def test_route_documents_hold_next_arrivals_and_are_found_by_code(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "routes")
    reports.write_route_documents(spark, base, out)
    t = Tables(spark, base)
    pages = {r.route_id: json.loads(r.json) for r in spark.read.parquet(out).collect()}
    details = {r.route_id: r.asDict(recursive=True) for r in reports.route_details(spark, base).collect()}
    iso = lambda row: {k: v.isoformat() if hasattr(v, "isoformat") else v for k, v in row.asDict().items()}
    alerts = [iso(r) for r in reports.station_alerts(spark, base).collect()]
    members = {(r.route_id, r.station_id) for r in reports.route_membership(spark, base).collect()}
    codes = {r.station_id: r.station_code for r in t.stations.collect()}
    soonest = {}
    for r in t.arrivals.filter("estimated_arrival > TIMESTAMP_NTZ '2024-03-31 12:00:00'").collect():
        key = codes.get(r.station_id), r.line
        soonest[key] = min(soonest.get(key, r.estimated_arrival), r.estimated_arrival)
    assert set(pages) == set(details)
    shown = 0
    for route, page in pages.items():
        assert page.pop("alerts") == [a for a in alerts if (route, a["station_id"]) in members]
        for stop in page["stations"]:
            due = stop.pop("next_arrival")
            if stop["station_code"] is not None:
                want = soonest.get((stop["station_code"], page["route_code"])) if page["route_code"] else None
                assert due == (want and want.isoformat())
                shown += due is not None
        assert page == {k: v for k, v in details[route].items() if k != "route_id"}
    assert shown
    code = next(p["route_code"] for p in pages.values() if p["route_code"])
    found = reports.route_document(spark, out, code)
    assert f"EqualTo(route_code,{code})" in found._jdf.queryExecution().toString()
    assert {r.route_id for r in found.collect()} == {i for i, p in pages.items() if p["route_code"] == code}
    assert reports.route_document(spark, out, "no such code").collect() == []
