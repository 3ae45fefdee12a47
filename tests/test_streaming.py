"""Stream intake equals batch intake whatever the batch boundaries, the
arrival order, repeated files and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from augur.plans import rides
from augur.streaming import intake
from tests.conftest import ODD, SMALL


def _land(rows, landing: str, table: str, parts: list) -> None:
    for name, idx in parts:
        pq.write_table(rows.take(idx), os.path.join(landing, f"{table}_{name}.parquet"))


def _same(a, b) -> None:
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_ride_stream_matches_batch_across_restarts(spark, folder):
    rows = pq.read_table(os.path.join(folder, "ride_hours.parquet"))
    n = rows.num_rows
    landing = tempfile.mkdtemp(prefix="rides-landing-")
    out = tempfile.mkdtemp(prefix="rides-out-")
    # Newest rows first, then the older ones: late arrivals must still merge.
    newest_first = sorted(range(n), key=lambda i: -i)
    _land(rows, landing, "ride_hours", [("a", newest_first[: n // 3]), ("b", newest_first[n // 3: 2 * n // 3])])
    intake.stream_ride_hours(spark, landing, out, files_per_batch=1)
    _land(rows, landing, "ride_hours", [("c", newest_first[2 * n // 3:]), ("d", list(range(0, n, 2)))])
    intake.stream_ride_hours(spark, landing, out, files_per_batch=1)
    intake.stream_ride_hours(spark, landing, out, files_per_batch=1)
    expected, bad = rides.curate_readings(spark.read.parquet(os.path.join(folder, "ride_hours.parquet")))
    _same(intake.curated_ride_hours(spark, out), expected)
    _same(intake.quarantined_ride_hours(spark, out), bad.distinct())
