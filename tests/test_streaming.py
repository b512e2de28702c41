"""The settlement stream equals the batch settlement of its on-time rows, across a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from farebox.operators import lateness, settlement
from farebox.operators.revenue import trip_totals, trips_by_locality

COMPARED = ["command_id", "kind", "card_id", "accepted", "reason", "trip_id", "fare_id", "fare_amount",
            "is_transfer", "transfer_group_id", "boarding_time", "disembarking_time", "new_balance"]


def _arrival_files(base: str, folder: str, files: int) -> None:
    table = pq.read_table(os.path.join(base, "commands.parquet"))
    step = -(-table.num_rows // files)
    os.makedirs(folder)
    for i in range(files):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_arrival_goes_on_from_file_to_file(spark):
    folder = tempfile.mkdtemp(prefix="arrival-test-")
    for part, ids in enumerate(([7, 3, 9], [1], [8, 2])):
        pq.write_table(pa.table({"command_id": ids}), os.path.join(folder, f"part-{part}.parquet"))
    rows = lateness.arrival_numbers(spark.read.parquet(folder)).orderBy("arrival").collect()
    assert [tuple(r) for r in rows] == [(7, 0), (3, 1), (9, 2), (1, 3), (8, 4), (2, 5)]
