"""Timelines, history, sky chunks, published tables, raw folders and calibration."""

import hashlib
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from compare import assert_same_rows, duckdb_rows
from starloom.operators.two_way_fit import fit_offsets
from starloom.plans import calibration, catalog, chunks, cube, history, release, sky, timelines
from starloom.plans.photometry import calibrated_magnitudes
from starloom.sources import whole_files

CASES = {
    "sky_chunk_tables": (chunks.sky_chunk_tables, chunks.SKY_CHUNK_TABLES_SQL),
    "brightening_episodes": (timelines.brightening_episodes, timelines.BRIGHTENING_EPISODES_SQL),
    "object_upsert_history": (history.object_upsert_history, history.OBJECT_UPSERT_HISTORY_SQL),
    "revisit_cadence": (timelines.revisit_cadence, timelines.REVISIT_CADENCE_SQL),
    "instant_colors": (timelines.instant_colors, timelines.INSTANT_COLORS_SQL),
    "release_object_table": (release.release_object_table, release.RELEASE_OBJECT_TABLE_SQL),
    "source_tables_to_table": (release.source_tables_to_table, release.SOURCE_TABLES_TO_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    query, sql = CASES[name]
    tables = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, tables), tables, sql, digits=None, rel=1e-7)


def test_cube_counts_exactly_and_estimates_closely(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.measurement_cube(spark, tables).collect()}
    want = {r[:3]: r[3:] for r in duckdb_rows(tables, cube.MEASUREMENT_CUBE_SQL)[1]}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] / objects - 1) <= 0.05 for k, (n, objects) in want.items())


def test_table_after_the_last_delivery_is_the_current_one(spark, sf0001):
    found = history.object_upsert_history(spark, sf0001)
    last = found.agg({"delivery_no": "max"}).first()[0]
    columns = ["object_id", "ra", "decl", "parent_id", "extendedness", "source_path", "n_versions"]
    assert sorted(history.table_after(found, last).select(columns).collect()) == sorted(catalog.object_catalog_upsert(spark, sf0001).select(columns).collect())


def test_close_pairs_share_a_chunk_also_across_zero(spark):
    places = [(1, 359.9999, 10.5), (2, 0.0001, 10.5), (3, 5.0, 19.9999), (4, 4.9999, 20.0001), (5, 100.0, 89.9999), (6, 280.0, 89.9999), (7, 50.5, 0.5)]
    objects = spark.createDataFrame(places, "object_id long, ra double, decl double")
    cells = {}
    for r in chunks.with_all_cells(objects).collect():
        cells.setdefault(r.object_id, set()).add((r.ra_cell, r.decl_cell))
    pairs = [(r.object_id_a, r.object_id_b) for r in sky.close_pairs(objects).collect()]
    assert sorted(pairs) == [(1, 2), (3, 4), (5, 6)]
    assert all(cells[a] & cells[b] for a, b in pairs)
    assert cells[7] == {(50, 0)} and len(cells[4]) == 4


def curve(spark, points):
    """(day, flux) of one object in one band, with an error of 1."""
    start = datetime(2025, 6, 1, tzinfo=timezone.utc)
    rows = [(1, i, "g", start + timedelta(days=day), flux, 1.0, 0) for i, (day, flux) in enumerate(points)]
    return spark.createDataFrame(rows, "object_id long, ccd_visit_id long, band string, obs_start timestamp, psf_flux double, psf_flux_err double, flags int")


@pytest.mark.parametrize("block_days", [1, 5, 1000])
def test_an_episode_across_blocks_is_one_row(spark, block_days):
    fluxes = [0.0] * 40
    for day in [*range(7, 20), 22, 39]:
        fluxes[day] = 100.0
    fluxes[12] = 150.0
    points = [(day, flux) for day, flux in enumerate(fluxes) if day not in range(14, 18)]  # a gap in time ends nothing
    found = timelines.bright_episodes(curve(spark, points), block_days=block_days).orderBy("episode_no").collect()
    assert [(r.episode_no, r.n_points, r.peak_flux, (r.ended_at - r.started_at).days) for r in found] == [(1, 9, 150.0, 12), (2, 1, 100.0, 0), (3, 1, 100.0, 0)]


@pytest.mark.parametrize("block_days", [1, 7, 1000])
def test_nearest_partner_is_found_across_blocks(spark, block_days):
    rng = np.random.default_rng(4)
    rows = [(int(rng.integers(3)), i, float(rng.integers(60)), "gr"[int(rng.random() < 0.3)]) for i in range(150)]
    start = datetime(2025, 6, 1, tzinfo=timezone.utc)
    table = [(o, v, 1.0, 1.0, 0, band, start + timedelta(days=day), float(v), 0.1) for o, v, day, band in rows]
    names = "object_id long, ccd_visit_id long, psf_flux double, psf_flux_err double, flags int, band string, obs_start timestamp, mag double, mag_err double"
    found = {r.ccd_visit_id: r.r_ccd_visit_id for r in timelines.nearest_colours(spark.createDataFrame(table, names), block_days=block_days).collect()}
    want = {v: min((abs(d2 - d), d2, v2) for o2, v2, d2, b2 in rows if o2 == o and b2 == "r")[2] for o, v, d, band in rows if band == "g"}
    assert found == want


def test_release_tables_join_without_a_shuffle(spark):
    columns = {
        "objects": "object_id long, ra double, decl double, extendedness double",
        "classes": "object_id long, spec_class string", "counts": "object_id long, n_measurements long",
        "fluxes": "object_id long, " + ", ".join(f"{b}_flux double" for b in release.BANDS),
    }
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = {name: release.write_bucketed(spark.createDataFrame([(1,) + (None,) * (c.count(",")), ], c), f"plan_{name}", 4) for name, c in columns.items()}
        joined = release.release_objects({name: spark.table(t) for name, t in tables.items()})
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 1 and "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for table in tables.values():
            spark.sql(f"DROP TABLE {table}")


def test_checksums_of_a_raw_folder(spark, workdir, monkeypatch):
    bodies = {"a b.csv": b"1,2\r\n", "c+d%20.csv": b"\n\n", "empty.csv": b"", "deep/er.bin": bytes(range(256)) * 50}
    for name, body in bodies.items():
        os.makedirs(os.path.dirname(f"{workdir}/{name}"), exist_ok=True)
        with open(f"{workdir}/{name}", "wb") as out:
            out.write(body)
    found = {r.path.split(workdir + "/")[1]: (r.n_bytes, r.sha256) for r in whole_files.file_checksums(spark, workdir).collect()}
    assert found == {name: (len(body), hashlib.sha256(body).hexdigest()) for name, body in bodies.items()}
    whole = {r.path.split(workdir + "/")[1]: bytes(r.content) for r in whole_files.read_whole_files(spark, workdir).collect()}
    assert whole == bodies
    assert [len(b) for b in whole_files.file_blocks(f"file://{workdir}/deep/er.bin", 5000)] == [5000, 5000, 2800]


def dense_offsets(item, group, value, weight):
    """The same fit by a dense solver, and the connected set of each group."""
    seen = np.zeros((item.max() + 1, group.max() + 1))
    seen[item, group] = weight
    total = np.maximum(seen.sum(axis=1), 1e-300)
    means = np.bincount(item, weight * value, len(seen)) / total
    right = np.bincount(group, weight * value, seen.shape[1]) - seen.T @ means
    offsets = np.linalg.lstsq(np.diag(seen.sum(axis=0)) - seen.T @ (seen / total[:, None]), right, rcond=1e-12)[0]
    linked = (seen > 0).T.astype(int) @ (seen > 0) > 0
    for _ in range(len(linked)):
        linked = linked @ linked
    return offsets - (linked @ offsets) / linked.sum(axis=1)


def test_offsets_match_a_dense_solver(spark):
    rng = np.random.default_rng(8)
    pairs = sorted({(int(i), int(i) % 3 * 8 + int(g)) for i, g in zip(rng.integers(0, 60, 200), rng.integers(0, 8, 200))} | {(60, 24)})
    item, group = np.array(pairs).T
    value = rng.normal(20, 1, 61)[item] + rng.normal(0, 0.2, 25)[group] + rng.normal(0, 0.05, len(item))
    weight = rng.uniform(1, 400, len(item))
    rows = [(int(i), int(g), float(v), float(w)) for i, g, v, w in zip(item, group, value, weight)]
    table = spark.createDataFrame(rows, "item long, visit long, value double, weight double")
    found = dict(fit_offsets(table, ["item"], "visit").collect())
    want = dense_offsets(item, group, value, weight)
    assert len(found) == 25 and found[24] == 0 and max(abs(found[g] - want[g]) for g in found) < 1e-6


def test_calibrated_zero_points_match_a_dense_solver(spark, sf0001):
    found = {r.ccd_visit_id: r for r in calibration.photometric_self_calibration(spark, sf0001).collect()}
    rows = calibrated_magnitudes(spark, sf0001).where("band is not null and snr >= 5").toPandas()
    assert sum(r.n_measurements for r in found.values()) == len(rows)
    for _, g in rows.groupby("band"):
        g = g.assign(w=g.mag_err**-2.0, wm=g.mag * g.mag_err**-2.0).groupby(["object_id", "ccd_visit_id"], as_index=False)[["w", "wm"]].sum()
        visits, at = np.unique(g.ccd_visit_id, return_inverse=True)
        want = dense_offsets(np.unique(g.object_id, return_inverse=True)[1], at, (g.wm / g.w).to_numpy(), g.w.to_numpy())
        for visit, offset in zip(visits, want):
            assert abs(found[visit].old_zero_point - offset - found[visit].new_zero_point) < 3e-4
