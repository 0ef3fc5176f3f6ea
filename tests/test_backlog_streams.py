"""Deliveries that landed while a stream was stopped are read together, yet count in landing order."""

import datetime as dt
import glob

import pytest

from starloom.streaming import seasons

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def backlog(spark, workdir):
    """Six deliveries made up for the test, each with a new measurement of object 7; the last repeats the first too."""
    fluxes = [1.0, 1.1, 0.9, 1.0, 9.0, 9.5]
    rows = [(f"/landing/{i}.csv", START + dt.timedelta(days=i), 1, f"7;{i};{flux};0.1;0") for i, flux in enumerate(fluxes)]
    again = (*rows[5][:2], 2, rows[0][3])
    for i, row in enumerate(rows):
        found = [row, again] if i == 5 else [row]
        spark.createDataFrame(found, "path string, modified_at timestamp, line_no int, line string").coalesce(1).write.parquet(
            f"{workdir}/landing/{i}"
        )
    visits = [(i, START + dt.timedelta(days=20 * i if i < 5 else 3), "g") for i in range(6)]
    return f"{workdir}/landing", spark.createDataFrame(visits, "ccd_visit_id long, obs_start timestamp, band string")


def batches(log_dir):
    return len(glob.glob(f"{log_dir}/batch_id=*"))


def test_seasons_of_a_backlog(spark, workdir, backlog):
    seasons.follow_seasons(spark, *backlog, f"{workdir}/log", f"{workdir}/checkpoint", gap_days=18)
    assert [r["n_measurements"] for r in seasons.object_seasons(spark, f"{workdir}/log").orderBy("started_at").collect()] == [3, 1, 1, 1]
    assert batches(f"{workdir}/log") == 1
