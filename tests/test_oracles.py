"""Every query with reference SQL, over whole tables, against DuckDB."""

from __future__ import annotations

import os

import pytest

from farebox.operators import fares
from farebox.plans import commands
from tests.helpers import assert_same, duck


def test_unsettled_commands_match_reference_sql(spark, data_dir):
    from farebox.operators.lateness import UNSETTLED_COMMANDS_SQL
    base = os.path.join(data_dir, "sf0.01")
    sql = UNSETTLED_COMMANDS_SQL.format(commands=os.path.join(base, "commands.parquet"))
    assert_same(commands.unsettled_commands(spark, base).collect(), duck(base).sql(sql).fetchall())
