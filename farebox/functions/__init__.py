"""Column expressions shared by the operators (all JVM-side built-ins)."""

from farebox.functions.columns import (
    active_flag, draw, end_stops, estimated_end, fare_type_for, full_name, group_id, iso_time,
    is_status_active, latency_band, money_out, money_sum, money_text, or_default, stop_count, zero_as_null,
)

__all__ = [
    "active_flag", "draw", "estimated_end", "fare_type_for", "full_name", "group_id",
    "iso_time", "is_status_active", "latency_band", "money_out", "money_sum", "money_text",
    "or_default", "zero_as_null", "stop_count", "end_stops",
]
