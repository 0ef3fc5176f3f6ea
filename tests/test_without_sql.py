"""Queries whose result is not fixed by SQL, checked against brute force and their error bounds."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from compare import duckdb_rows
from starloom.plans import approx, photometry, sky
from starloom.plans.sql_rules import measurements_cte, visit_rows_cte


def test_friends_of_friends_equals_union_find_over_brute_force_pairs(spark, sf001):
    _, pairs = duckdb_rows(sf001, sky.NEIGHBOR_PAIRS_SQL)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in members.values() for v in g}
    got = {r.object_id: (r.group_id, r.group_size) for r in sky.friends_of_friends_groups(spark, sf001).collect()}
    assert got == expected


def test_friends_of_friends_chains_links(spark):
    # Made-up positions: a chain of three objects 8" apart (ends 16" apart), a pair, a loner.
    step = 8.0 / 3600.0
    rows = [(1, 10.0, 0.0), (2, 10.0 + step, 0.0), (3, 10.0 + 2 * step, 0.0), (7, 50.0, -30.0),
            (5, 50.0, -30.0 + 5.0 / 3600.0), (9, 200.0, 45.0)]
    objects = spark.createDataFrame(rows, "object_id long, ra double, decl double")
    got = {r.object_id: (r.group_id, r.group_size) for r in sky.fof_groups(objects).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 7: (5, 2)}


def test_pairs_across_ra_wrap_and_near_the_pole(spark):
    # Made-up positions straddling ra = 0 and close to the north pole.
    rows = [(1, 359.9999, 10.0), (2, 0.0001, 10.0), (3, 0.0, 89.9995), (4, 180.0, 89.9995), (5, 90.0, 89.9990)]
    objects = spark.createDataFrame(rows, "object_id long, ra double, decl double")
    got = {(r.object_id_a, r.object_id_b) for r in sky.close_pairs(objects).collect()}
    assert got == {(1, 2), (3, 4), (3, 5), (4, 5)}


def _exact(sf001, sql):
    return duckdb_rows(sf001, sql)[1]


def test_distinct_counts_within_bounds(spark, sf001):
    exact_total = _exact(sf001, f"WITH {measurements_cte()} SELECT count(DISTINCT object_id) FROM meas")[0][0]
    est = approx.approx_distinct_objects(spark, sf001).first().n_objects_est
    assert abs(est - exact_total) <= 0.02 * exact_total
    exact = dict(_exact(sf001, f"WITH {measurements_cte()} SELECT ccd_visit_id, count(DISTINCT object_id) FROM meas GROUP BY 1"))
    got = {r.ccd_visit_id: r.n_objects_est for r in approx.approx_distinct_objects_per_visit(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_rank_bounds(spark, sf001):
    values = {}
    for band, flux in _exact(sf001, f"WITH {visit_rows_cte()} SELECT band, psf_flux FROM vrows WHERE band IS NOT NULL"):
        values.setdefault(band, []).append(flux)
    got = {r.band: r for r in approx.approx_flux_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for band, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[band].n == n
        for q, est in ((0.5, got[band].p50), (0.9, got[band].p90), (0.99, got[band].p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= est <= vs[hi - 1]


def test_heavy_hitters_within_bounds(spark, sf001):
    counts = dict(_exact(sf001, """
        SELECT string_split(line, ';')[1], count(*) FROM forced_source_lines
        WHERE len(string_split(line, ';')) >= 3 GROUP BY 1"""))
    total = sum(counts.values())
    got = {r.deep_source_id: r.est_lines for r in approx.approx_heavy_hitter_objects(spark, sf001).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.01 * counts[k] for k in got)


def _gls_best(t, y, e, freqs):
    w = 1.0 / e**2
    w = w / w.sum()
    best = (-1.0, None)
    for k, f in enumerate(freqs):
        c, s = np.cos(2 * np.pi * f * t), np.sin(2 * np.pi * f * t)
        Y, C, S = (w * y).sum(), (w * c).sum(), (w * s).sum()
        YY = (w * y * y).sum() - Y * Y
        YC = (w * y * c).sum() - Y * C
        YS = (w * y * s).sum() - Y * S
        CC = (w * c * c).sum() - C * C
        SS = (w * s * s).sum() - S * S
        CS = (w * c * s).sum() - C * S
        p = (SS * YC**2 + CC * YS**2 - 2 * CS * YC * YS) / (YY * (CC * SS - CS**2))
        if p > best[0]:
            best = (p, k)
    return best


def _planted(spark):
    # A made-up variable object: a 3.7-day sinusoid sampled at uneven nights, plus a constant one.
    rng = np.random.default_rng(5)
    days = np.sort(rng.uniform(0, 400, 120))
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, d in enumerate(days):
        flux = 1000.0 + 300.0 * math.sin(2 * math.pi * d / 3.7) + rng.normal(0, 10)
        rows.append((1, 100 + i, "r", t0 + dt.timedelta(days=float(d)), flux, 10.0, 0))
        rows.append((2, 100 + i, "r", t0 + dt.timedelta(days=float(d)), 500.0 + rng.normal(0, 5), 5.0, 0))
    schema = "object_id long, ccd_visit_id long, band string, obs_start timestamp, psf_flux double, psf_flux_err double, flags int"
    t = np.array([(t0 + dt.timedelta(days=float(d)) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() / 86400.0 for d in days])
    y = np.array([r[4] for r in rows if r[0] == 1])
    return spark.createDataFrame(rows, schema), t, y


def test_periodogram_recovers_a_planted_period(spark):
    curve, t, y = _planted(spark)
    chosen = spark.createDataFrame([(1,)], "object_id long")
    best = photometry.best_periods(curve, chosen).collect()
    assert len(best) == 1 and best[0].object_id == 1 and best[0].n_points == 120
    assert abs(best[0].period_days - 3.7) < 0.01
    f_lo, f_hi = 1.0 / 100.0, 1.0 / 0.1
    n = int(np.floor((f_hi - f_lo) * (t.max() - t.min()) * 5.0) + 1)
    freqs = f_lo + np.arange(n) * (f_hi - f_lo) / (n - 1)
    power, k = _gls_best(t, y, np.full(len(y), 10.0), freqs)
    assert math.isclose(best[0].period_days, 1.0 / freqs[k], rel_tol=1e-9)
    assert math.isclose(best[0].power, power, rel_tol=1e-6)
    dealt = photometry.best_periods(curve, chosen, block=20).collect()  # a long curve's points are dealt over tasks
    assert dealt[0].period_days == best[0].period_days and dealt[0].n_points == 120
    assert math.isclose(dealt[0].power, power, rel_tol=1e-6)


def test_every_chosen_object_gets_a_row(spark):
    curve, _, _ = _planted(spark)
    chosen = spark.createDataFrame([(1,), (99,)], "object_id long")
    rows = {r.object_id: r.period_days for r in photometry.best_periods(curve.limit(6), chosen).collect()}
    assert set(rows) == {1, 99} and rows[99] is None
