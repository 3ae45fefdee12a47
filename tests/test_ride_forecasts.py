"""Random trees, gradient steps and zipped exports on small made-up rows."""

from __future__ import annotations

import logging
import zipfile

import numpy as np
import pandas as pd
import pytest
from augur.plans.rides import archived_readings

NAMES = ["a", "b", "c d"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)).round(2) * [1, 10, 0.1] + [0, 50, 3]
    y = (20 * (x[:, 0] > 0) + x[:, 1] + rng.normal(size=400)).round()
    return pd.DataFrame({"k": range(400), "a": x[:, 0], "b": x[:, 1], "c d": x[:, 2], "y": y})


def test_zipped_exports(spark, tmp_path, caplog):
    """Made-up exports: reordered and missing columns, empty fields, quotes, no rows, no member."""
    members = {
        "one": {"hour.csv": "station_id,reading_id,dteday,temp,loaded_at\n7,1,2023-01-02,0.1,2023-01-02 03:04:05\n\n7,2,,,\n",
                "readme.txt": "hour.csv"},
        "two": {"hour.csv": '﻿reading_id,cnt,other\r\n"3",4,"a\nb"\r\n3,4\r\n'},
        "bare": {"hour.csv": ""},
        "lacking": {"day.csv": "reading_id\n9\n"},
    }
    for name, files in members.items():
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as out:
            for member, text in files.items():
                out.writestr(member, text)
    (tmp_path / "notes.txt").write_text("not an archive")
    with caplog.at_level(logging.WARNING):
        rows = archived_readings(spark, str(tmp_path)).orderBy("reading_id").collect()
    assert [(r.reading_id, r.station_id, r.temp, r.cnt) for r in rows] == [
        (1, 7, 0.1, None), (2, 7, None, None), (3, None, None, 4), (3, None, None, 4)]
    assert (str(rows[0].dteday), str(rows[0].loaded_at)) == ("2023-01-02", "2023-01-02 03:04:05")
    assert [m for m in caplog.messages if "lacking.zip" in m] and not [m for m in caplog.messages if "one.zip" in m]
