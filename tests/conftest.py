"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import duckdb
import pytest

from augur.core.session import get_session

DATA = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA, "sf0.001")
ODD = os.path.join(DATA, "odd")
TABLES = ["firm_reports", "firm_filings", "feature_lists", "shoppers", "member_profiles", "census_people",
          "ride_hours", "daily_demand", "embeddings", "documents"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", shuffle_partitions=4, app_name="augur-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=[SMALL, ODD], ids=["sf0.001", "odd"])
def folder(request):
    return request.param


def duck(folder: str):
    """A DuckDB connection with each table as a view under its own name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
