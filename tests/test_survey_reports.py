"""Depth, variability by time lag, withdrawn files, and seasons that late deliveries join."""

import datetime as dt
import itertools
import random

import pytest

from compare import assert_same_rows
from starloom.plans import depth, time_lags, withdrawal
from starloom.streaming import seasons

UTC = dt.timezone.utc
CASES = {
    "survey_depth_map": (depth.survey_depth_map, depth.SURVEY_DEPTH_MAP_SQL),
    "variability_by_time_lag": (time_lags.variability_by_time_lag, time_lags.VARIABILITY_BY_TIME_LAG_SQL),
    "file_withdrawal_impact": (withdrawal.file_withdrawal_impact, withdrawal.FILE_WITHDRAWAL_IMPACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    query, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, tables), tables, sql, digits=None, rel=1e-7)


def test_a_late_delivery_joins_two_seasons(spark, workdir):
    """Days 0 and 100 are two seasons until day 40 lands; day 160 is just near enough, day 221 is not."""
    start = dt.datetime(2026, 1, 1, 3, tzinfo=UTC)
    days = [0, 100, 40, 160, 221]
    visits = spark.createDataFrame([(i, start + dt.timedelta(days=d), " G ") for i, d in enumerate(days)], "ccd_visit_id long, obs_start timestamp, band string")
    sizes = []
    for number in range(len(days)):  # the job stops after each delivery and starts again for the next
        lines = [f"7;{number};{number + 1}.0;1.0;0", f"7;{max(0, number - 1)};{max(1, number)}.0;1.0;0", ""]  # the second repeats an earlier line
        rows = [(f"/landing/{number}.csv", start, i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "path string, modified_at timestamp, line_no int, line string").coalesce(1).write.parquet(f"{workdir}/landing/{number}")
        seasons.follow_seasons(spark, f"{workdir}/landing", visits, f"{workdir}/log", f"{workdir}/checkpoint")
        found = seasons.object_seasons(spark, f"{workdir}/log").orderBy("started_at").collect()
        sizes.append([r.n_measurements for r in found])
    assert sizes == [[1], [1, 1], [3], [4], [4, 1]]
    first, last = found
    assert (first.object_id, first.band, first.wmean_flux, last.wmean_flux) == (7, "g", 2.5, 5.0)
    assert (first.ended_at - first.started_at).days == 160


def test_lags_of_many_curves_are_not_held_together(spark):
    """Each curve's rows leave the task as they are found, and match a comparison of all pairs."""
    rng, rows = random.Random(1), []
    for i in range(300):
        start = dt.date(2026, 1, 1)
        rows += [(i % 60, "gr"[i % 2], start + dt.timedelta(days=rng.randrange(40)), rng.uniform(15, 20), rng.uniform(0.01, 0.1)) for _ in range(5)]
    curves = time_lags.night_curves(spark.createDataFrame(rows, "object_id long, band string, night date, mag double, mag_err double"))
    pairs = time_lags.night_pairs(curves)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("MapInArrow")[0] and "Generate" not in plan
    want = {}
    for (i, band, night, mag, err), (j, other_band, other_night, other_mag, other_err) in itertools.combinations(rows, 2):
        if (i, band) == (j, other_band):
            sums = want.setdefault((i, band, abs((night - other_night).days)), [0, 0.0, 0.0])
            for k, value in enumerate((1, (mag - other_mag) ** 2, err**2 + other_err**2)):
                sums[k] += value
    found = {(r.object_id, r.band, r.lag_nights): [r.pairs, r.sq_diff, r.sq_err] for r in pairs.collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
