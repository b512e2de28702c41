"""The raw command log: validation into typed commands, and quarantine.

Each ``payload`` is parsed once into a VARIANT (``try_parse_json``), and the
JSON type of every field is read with ``schema_of_variant``.  That keeps the
strict request schema JVM-side: ids must be integral JSON numbers, the amount
any JSON number (kept to cents, rounding half up), and text, booleans, empty
strings or truncated bodies make a command invalid.  Retried rows share their
``command_id`` and are identical, so one row per id is kept.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import MONEY

#: Required fields of each accepted command kind.
REQUIRED = {
    "recharge": ("card_id", "amount"),
    "start": ("card_id", "route_id", "boarding_station_id"),
    "end": ("trip_id", "disembarking_station_id"),
    "complete": ("card_id", "route_id", "boarding_station_id", "disembarking_station_id"),
}
#: Optional crew fields, read for the kinds that open trips.
OPTIONAL_CREW = ("vehicle_id", "driver_id")
CREW_KINDS = ("start", "complete")
ID_FIELDS = ("card_id", "route_id", "boarding_station_id", "disembarking_station_id", "trip_id")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _ids(fields: tuple[str, ...]) -> Column:
    """Per field of the struct ``_f``, in order, its integer value ``id``, and whether it holds ``other`` things.

    One function for all fields keeps the code that Spark generates small:
    written out for each field, it is too long for the JVM to compile.
    """
    def read(value: Column) -> Column:
        return F.struct(value.alias("v"), F.schema_of_variant(value).alias("t"), F.try_variant_get(value, "$", "bigint").alias("i"))

    def check(r: Column) -> Column:
        kind = r["t"]
        whole = F.when(kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(r["v"], "$", "double") == F.floor(F.try_variant_get(r["v"], "$", "double"))) \
            .otherwise(kind.isin(*_INTEGER_TYPES) | (kind.startswith("DECIMAL(") & kind.endswith(",0)")))
        integral = F.coalesce(whole & r["i"].isNotNull(), F.lit(False))
        return F.struct(F.when(integral, r["i"]).alias("id"), (~integral & F.coalesce(kind != "VOID", F.lit(False))).alias("other"))

    return F.transform(F.transform(F.array(*[F.col(f"_f.{f}") for f in fields]), read), check)


def validate_commands(commands: DataFrame) -> DataFrame:
    """One typed row per command id with a ``valid`` flag (see the module doc for the rules)."""
    return typed_commands(commands.dropDuplicates(["command_id"]))


def typed_commands(commands: DataFrame) -> DataFrame:
    """:func:`validate_commands` for rows that hold each command id once."""
    fields = ID_FIELDS + OPTIONAL_CREW
    body = ", ".join(f"{f}: variant" for f in (*fields, "amount"))
    # A body that is no object has no fields, so none of those that its kind requires.
    parsed = commands.withColumn("_f", F.expr(f"try_variant_get(try_parse_json(payload), '$', 'struct<{body}>')"))
    parsed = parsed.select("command_id", "ts", "kind", _ids(fields).alias("_ids"), F.schema_of_variant("_f.amount").alias("_amount_type"),
                           F.try_variant_get(F.col("_f.amount"), "$", "decimal(12,2)").alias("_amount"))
    at = {f: F.col("_ids")[i] for i, f in enumerate(fields)}
    amount_ok = F.coalesce(F.col("_amount_type").isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | F.col("_amount_type").startswith("DECIMAL("),
                           F.lit(False)) & F.col("_amount").isNotNull()

    valid = F.lit(False)
    for kind, required in REQUIRED.items():
        ok = [amount_ok if f == "amount" else at[f]["id"].isNotNull() for f in required]
        if kind in CREW_KINDS:
            ok += [~at[f]["other"] for f in OPTIONAL_CREW]
        valid = F.when(F.col("kind") == kind, functools.reduce(Column.__and__, ok)).otherwise(valid)

    def typed(f: str) -> Column:
        kinds = CREW_KINDS if f in OPTIONAL_CREW else [k for k, fs in REQUIRED.items() if f in fs]
        known = F.col("valid") & F.col("kind").isin(*kinds)
        return F.when(known & (at[f]["id"] != 0) if f in OPTIONAL_CREW else known, at[f]["id"]).alias(f)

    amount = F.when(F.col("valid") & (F.col("kind") == "recharge"), F.col("_amount")).cast(MONEY).alias("amount")
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).select(
        "command_id", "ts", "kind", "valid", *[typed(f) for f in ID_FIELDS], amount, *[typed(f) for f in OPTIONAL_CREW])


def invalid_commands(commands: DataFrame) -> DataFrame:
    """Raw rows (one per command id) whose body breaks the request schema, for quarantine."""
    typed = validate_commands(commands).filter(~F.col("valid")).select("command_id")
    return commands.dropDuplicates(["command_id"]).join(typed, "command_id", "left_semi")


def write_quarantine(commands: DataFrame, path: str) -> None:
    """Write invalid commands with their raw payload, partitioned by command date."""
    (invalid_commands(commands).withColumn("command_date", F.to_date("ts"))
     .write.mode("overwrite").partitionBy("command_date").parquet(path))


def _sql_integral(field: str) -> str:
    t = f"json_type(jp, '$.{field}')"
    v = f"TRY_CAST(json_extract_string(jp, '$.{field}') AS DOUBLE)"
    return f"coalesce({t} IN ('UBIGINT', 'BIGINT') OR ({t} = 'DOUBLE' AND {v} = floor({v})), false)"


def _sql_required(kind: str) -> str:
    parts = []
    for f in REQUIRED[kind]:
        if f == "amount":
            parts.append(f"coalesce(json_type(jp, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)")
        else:
            parts.append(_sql_integral(f))
    if kind in CREW_KINDS:
        for f in OPTIONAL_CREW:
            parts.append(f"(json_type(jp, '$.{f}') IS NULL OR json_type(jp, '$.{f}') = 'NULL' "
                         f"OR {_sql_integral(f)})")
    return " AND ".join(parts)


def _sql_value(field: str) -> str:
    kinds = ", ".join(f"'{k}'" for k, fs in REQUIRED.items() if field in fs)
    return (f"CASE WHEN valid AND kind IN ({kinds}) THEN "
            f"CAST(CAST(json_extract_string(jp, '$.{field}') AS DOUBLE) AS BIGINT) END AS {field}")


def _sql_crew(field: str) -> str:
    v = f"CAST(CAST(json_extract_string(jp, '$.{field}') AS DOUBLE) AS BIGINT)"
    return (f"CASE WHEN valid AND kind IN ('start', 'complete') AND {v} <> 0 THEN {v} END AS {field}")


VALIDATE_COMMANDS_SQL = (
    "WITH c AS (SELECT DISTINCT command_id, ts, kind, payload FROM commands),\n"
    "j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM c),\n"
    "p AS (SELECT *, coalesce(json_type(jp) = 'OBJECT', false) AS is_obj FROM j),\n"
    "v AS (SELECT *, coalesce(is_obj AND CASE kind "
    + " ".join(f"WHEN '{k}' THEN {_sql_required(k)}" for k in REQUIRED)
    + " ELSE false END, false) AS valid FROM p)\n"
    "SELECT command_id, ts, kind, valid, "
    + ", ".join(_sql_value(f) for f in ("card_id", "route_id", "boarding_station_id",
                                        "disembarking_station_id", "trip_id"))
    + ", CASE WHEN valid AND kind = 'recharge' THEN "
      "CAST(json_extract_string(jp, '$.amount') AS DECIMAL(12,2)) END AS amount, "
    + ", ".join(_sql_crew(f) for f in OPTIONAL_CREW)
    + " FROM v"
)
