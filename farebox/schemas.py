"""Declared schemas of the fare-card tables.

Ids are BIGINT, money is DECIMAL(12,2) in pesos and event times are
TIMESTAMP_NTZ (wall-clock times of the transit system, no zone shift).
Readers always apply these schemas instead of inferring them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
#: Sums of money keep two decimals and ten more integer digits.
MONEY_SUM = T.DecimalType(22, 2)

_L, _S, _B, _I, _D = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "locations": _struct(("location_id", _L), ("name", _S)),
    "stations": _struct(
        ("station_id", _L), ("station_code", _S), ("name", _S), ("station_type", _S),
        ("is_active", _B), ("location_id", _L), ("address", _S), ("latitude", _D),
        ("longitude", _D), ("locality", _S), ("status", _S), ("capacity", _I),
        ("current_occupancy", _I)),
    "routes": _struct(
        ("route_id", _L), ("route_code", _S), ("route_name", _S), ("route_type", _S),
        ("is_active", _B), ("origin_station_id", _L), ("destination_station_id", _L),
        ("concessionaire_id", _L)),
    "intermediate_stations": _struct(("route_id", _L), ("station_id", _L), ("sequence_order", _I)),
    "fares": _struct(
        ("fare_id", _L), ("fare_type", _S), ("value", MONEY), ("start_date", _DATE),
        ("end_date", _DATE)),
    "users": _struct(
        ("user_id", _L), ("first_name", _S), ("last_name", _S), ("registration_date", _TS)),
    "cards": _struct(
        ("card_id", _L), ("user_id", _L), ("status", _S), ("balance", MONEY),
        ("last_used_date", _TS), ("update_date", _DATE)),
    "recharges": _struct(
        ("recharge_id", _L), ("card_id", _L), ("amount", MONEY), ("recharge_timestamp", _TS)),
    "trips": _struct(
        ("trip_id", _L), ("card_id", _L), ("route_id", _L), ("vehicle_id", _L), ("driver_id", _L),
        ("boarding_station_id", _L), ("disembarking_station_id", _L), ("boarding_time", _TS),
        ("disembarking_time", _TS), ("fare_id", _L), ("is_transfer", _B),
        ("transfer_group_id", _S)),
    "arrivals": _struct(
        ("station_id", _L), ("line", _S), ("destination", _S), ("estimated_arrival", _TS),
        ("status", _S)),
    "alerts": _struct(
        ("alert_id", _L), ("station_id", _L), ("type", _S), ("message", _S), ("severity", _S),
        ("start_time", _TS), ("end_time", _TS)),
    "commands": _struct(("command_id", _L), ("ts", _TS), ("kind", _S), ("payload", _S)),
    "vehicles": _struct(("vehicle_id", _L), ("concessionaire_id", _L), ("status", _S)),
    "drivers": _struct(("driver_id", _L), ("concessionaire_id", _L), ("status", _S)),
    "request_log": _struct(
        ("request_id", _L), ("ts", _TS), ("endpoint", _S), ("latency_ms", _D),
        ("status_code", _I), ("cache_hit", _B)),
}

#: Typed commands after validation of the raw log.
TYPED_COMMANDS = _struct(
    ("command_id", _L), ("ts", _TS), ("kind", _S), ("valid", _B), ("card_id", _L),
    ("route_id", _L), ("boarding_station_id", _L), ("disembarking_station_id", _L),
    ("trip_id", _L), ("amount", MONEY), ("vehicle_id", _L), ("driver_id", _L))

#: One settlement outcome per command.
OUTCOMES = _struct(
    ("command_id", _L), ("kind", _S), ("card_id", _L), ("accepted", _B), ("reason", _S),
    ("trip_id", _L), ("fare_id", _L), ("fare_amount", MONEY), ("is_transfer", _B),
    ("transfer_group_id", _S), ("boarding_time", _TS), ("disembarking_time", _TS),
    ("vehicle_id", _L), ("driver_id", _L), ("new_balance", MONEY))
