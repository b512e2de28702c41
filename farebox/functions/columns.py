"""Reusable Column expressions.

All of these are compositions of ``pyspark.sql.functions`` built-ins, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import MONEY_SUM

#: Fare types the tariff rules ask for.
STANDARD_SITP = "STANDARD_SITP"
STANDARD_CABLE = "STANDARD_CABLE"
TRANSFER_0_COST = "TRANSFER_0_COST"
#: Fare used when the fares table has no valid standard tariff at all.
DEFAULT_FARE_ID, DEFAULT_FARE_VALUE, DEFAULT_FARE_TYPE = 1, "2950.00", STANDARD_SITP
#: Route type priced with the cable tariff (exact, case-sensitive).
CABLE = "CABLE"
#: Card status that allows travel and recharges (exact, case- and blank-sensitive).
ACTIVE = "active"
#: Currency label of all money outputs.
CURRENCY = "COP"
#: Transfer window in minutes, measured from the previous trip's boarding.
TRANSFER_WINDOW_MINUTES = 90


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_status_active(status) -> Column:
    """True only for the exact status ``active``; NULL, ``Active`` or ``ACTIVE `` are false.

    A null-safe equality, so that as a filter it is pushed into the Parquet scan.
    """
    return _c(status).eqNullSafe(F.lit(ACTIVE))


def active_flag(flag) -> Column:
    """A nullable boolean flag where NULL counts as false (null-safe, pushable as a filter)."""
    return _c(flag).eqNullSafe(F.lit(True))


def full_name(first, last) -> Column:
    """``first last`` as stored; a NULL part is skipped and both NULL give NULL."""
    first, last = _c(first), _c(last)
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last))


def station_label(name, code) -> Column:
    """A station as pages show it: ``name (code)``; NULL if either is."""
    return F.concat(_c(name), F.lit(" ("), _c(code), F.lit(")"))


def fare_type_for(route_type, is_transfer) -> Column:
    """Tariff wanted for a boarding: transfer, else cable, else the standard fare."""
    return (F.when(active_flag(is_transfer), F.lit(TRANSFER_0_COST))
            .when(F.coalesce(_c(route_type) == F.lit(CABLE), F.lit(False)), F.lit(STANDARD_CABLE))
            .otherwise(F.lit(STANDARD_SITP)))


def estimated_end(ts, from_station, to_station) -> Column:
    """Estimated arrival: ``ts`` plus 15 minutes plus 2 minutes per station-id step.

    NULL where the ids lie so far apart that the minutes don't fit into an INT (over 4,000 years).
    """
    steps = F.abs(F.try_subtract(_c(to_station), _c(from_station)))
    minutes = F.try_add(F.lit(15), F.try_multiply(F.lit(2), steps)).try_cast("int")
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def zero_as_null(x) -> Column:
    """0 becomes NULL (unknown coordinates, free fares shown as no fare)."""
    return F.nullif(_c(x), F.lit(0))


def or_default(x, default) -> Column:
    """NULL becomes ``default``."""
    return F.coalesce(_c(x), F.lit(default))


def money_sum(x) -> Column:
    """Sum of money as DECIMAL(22,2), 0 instead of NULL when nothing was summed."""
    return F.coalesce(F.sum(_c(x)), F.lit(0)).cast(MONEY_SUM)


def money_out(x) -> Column:
    """Money as a double for JSON-style outputs."""
    return _c(x).cast("double")


def money_text(x) -> Column:
    """Money as two-place text, as used in rejection messages."""
    return _c(x).cast("decimal(22,2)").cast("string")


def group_id(key) -> Column:
    """A fresh journey id in UUID layout derived from ``key``.

    Derived by hashing, so it is stable under task retries and reruns.
    """
    h = F.md5(F.concat(F.lit("journey:"), _c(key).cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def draw(seed, key) -> Column:
    """A seeded pseudo-random non-negative BIGINT for ``key`` (stable across runs)."""
    return F.xxhash64(F.lit(seed), _c(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def latency_band(ms) -> Column:
    """Latency band after rounding: over 500 ms slow, over 100 ms medium, else fast."""
    r = F.round(_c(ms))
    return (F.when(r.isNull(), F.lit(None).cast("string")).when(r > 500, F.lit("slow"))
            .when(r > 100, F.lit("medium")).otherwise(F.lit("fast")))


def iso_time(ts) -> Column:
    """ISO-8601 text with six fraction digits, none when they are zero; NULL stays NULL."""
    ts = _c(ts)
    return F.when(F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")) \
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def stop_count(stops) -> Column:
    """Number of elements of a stop array (a stop listed twice counts twice)."""
    return F.size(_c(stops))


def end_stops(stops) -> Column:
    """First and last element of a stop array (NULL for an empty array)."""
    a = _c(stops)
    return F.struct(F.try_element_at(a, F.lit(1)).alias("first"), F.try_element_at(a, F.lit(-1)).alias("last"))


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime`` (no zone conversion on the way in)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
