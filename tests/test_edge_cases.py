"""Hand-built lines for the rules the release data rarely exercises.

All lines below are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.validity import BAD_VALUE, BLANK, SHORT, wide_selection_lines
from starloom.plans import export, files, measurements, selection
from starloom.plans.catalog import current_objects

T0 = dt.datetime(2026, 1, 1)


def lines_df(spark, rows, path="/landing/a.csv", start=1, when=T0):
    data = [(path, when, start + i, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "path string, modified_at timestamp, line_no int, line string")


def wide_line(f1, f3, f55, width=56):
    fields = ["0"] * width
    fields[0], fields[2] = f1, f3
    if width >= 55:
        fields[54] = f55
    return ",".join(fields)


def test_selection_thresholds_and_spellings(spark):
    rows = [
        wide_line("433327840000000", "90", "0.17"),  # strict bounds: passes nothing
        wide_line("433327840000001", "90.0001", "0.175"),  # passes all three
        wide_line("433327839999999", "", ""),  # empty measurements become -1
        wide_line("433327840000002", "NaN", "0.18"),  # NaN never passes, upper bound excluded
        wide_line("+0433327840000003", "1e2", "NaN"),  # sign and leading zero, exponent
        wide_line("1", "Infinity", "0.1799"),  # independent tests
        wide_line(" 433327840000004 ", "-Infinity", "-0.5"),  # padded id
    ]
    counts = selection.selection_counts(lines_df(spark, rows)).first()
    assert (counts.n_id, counts.n_ra, counts.n_ue1, counts.n_rejected) == (4, 3, 2, 0)
    fields = {r.object_id: r for r in selection.wide_fields(lines_df(spark, rows)).collect()}
    assert fields[433327839999999].ra_ps == -1.0 and fields[433327839999999].ue1_sg == -1.0
    assert 433327840000003 in fields


def test_selection_rejects_with_reasons(spark):
    rows = [
        "",
        "objectId,parentObjectId,ra_PS" + ",x" * 53,  # header
        wide_line("433327840000001", "1", "0.1", width=54),  # cut short
        wide_line("abc", "1", "0.1"),
        wide_line("433327840000001", "NULL", "0.1"),
        wide_line("99999999999999999999", "1", "0.1"),  # does not fit 64 bits
        wide_line("433327840000001", "1", "", width=55),  # 55 fields, last empty: valid
    ]
    judged = wide_selection_lines(lines_df(spark, rows)).orderBy("line_no").collect()
    assert [r.reason for r in judged] == [BLANK, BAD_VALUE, SHORT, BAD_VALUE, BAD_VALUE, BAD_VALUE, None]
    assert judged[-1].ue1_sg == -1.0


def test_join_keys_compare_as_text(spark):
    forced = lines_df(spark, ["1;a;10.50", "1;b;1e-30", '1;c;"4;5"', "2;a;7", "007;a;3", "3;a;;x", ";a;5", "x;y"])
    objects = lines_df(spark, ["1;10.0;-5.0", "7;30.0;3.0", "3;20.0;1.0", "3;21.0;2.0", ";40.0;4.0", ""], path="/landing/o.csv")
    got = sorted(r.record for r in export.joined_records(forced, objects).collect())
    assert got == sorted(["1;10.50;10.0;-5.0", "1;1e-30;10.0;-5.0", '1;"4;10.0;-5.0', "3;;20.0;1.0", "3;;21.0;2.0", ";5;40.0;4.0"])
    left = export.joined_records(forced, objects, how="left").collect()
    assert len(left) == 6 + 2
    assert {r.record for r in left if r.ra is None} == {"2;7;;", "007;3;;"}
    counts = {r.deep_source_id: (r.n_forced, r.n_object, r.n_joined) for r in export.key_join_counts(forced, objects).collect()}
    assert counts["3"] == (1, 2, 2) and counts["7"] == (0, 1, 0) and counts["007"] == (1, 0, 0)


def test_file_sums_rules(spark):
    a = lines_df(spark, ["1,10,x", "2,-3,y"], path="/landing/a.csv")
    b = lines_df(spark, ["1,5,x", "2,7,y"], path="/landing/b c+d%.csv")
    c = lines_df(spark, ["1,4,x\r", "2,6,y"], path="/landing/crlf.csv")
    d = lines_df(spark, ["1,8,x", ""], path="/landing/tail.csv")
    e = lines_df(spark, ["1,2", "1,,x", "#eof", "1, 3 ,x"], path="/landing/odd.csv")
    big = lines_df(spark, ["1,9223372036854775807,x", "2,9223372036854775807,y"], path="/landing/big.csv")
    lines = a.unionByName(b).unionByName(c).unionByName(d).unionByName(e).unionByName(big)
    paths = ["/landing/a.csv", "/landing/b c+d%.csv", "/landing/crlf.csv", "/landing/tail.csv", "/landing/odd.csv",
             "/landing/big.csv", "/landing/empty.csv"]
    listed = spark.createDataFrame([(p, "source_table", T0) for p in paths], "path string, dataset string, modified_at timestamp")
    totals = {r.path: int(r.total) for r in files.file_totals(lines, listed).collect()}
    assert totals == {
        "/landing/a.csv": 7, "/landing/b c+d%.csv": 12, "/landing/crlf.csv": 10, "/landing/tail.csv": 8,
        "/landing/odd.csv": 5, "/landing/big.csv": 2 * 9223372036854775807, "/landing/empty.csv": 0,
    }
    report = {r.path: r.report for r in files.file_totals(lines, listed).collect()}
    assert report["/landing/empty.csv"] == "/landing/empty.csv: sum of values 2d field = 0"
    total = files.folder_total(lines, listed).first()
    assert int(total.total) == sum(totals.values())
    assert (total.n_rejected, total.n_files) == (2, 7)


def test_object_versions_latest_wins(spark):
    early = lines_df(spark, ["007;10.0;1.0;;1", "8;20.0;2.0", "9;NaN;1.0"], path="/landing/o1.csv", when=T0)
    late = lines_df(spark, ["7;11.0;1.5;42;x"], path="/landing/o0_fix.csv", when=T0 + dt.timedelta(days=3))
    got = {r.object_id: r for r in current_objects(early.unionByName(late)).collect()}
    assert set(got) == {7, 8}
    assert (got[7].ra, got[7].parent_id, got[7].extendedness, got[7].n_versions) == (11.0, 42, None, 2)
    assert got[7].source_path == "/landing/o0_fix.csv"


def test_plain_decimal_rendering(spark):
    values = [1.23456785e7, 1.0e-5, 5.0, -362.905, 1.0e10, 0.001, -2.5e-7, 2e23, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(measurements.plain_decimal(F.col("x"))).collect()]
    assert got == ["12345678.5", "0.00001", "5", "-362.905", "10000000000", "0.001", "-0.00000025", "2" + "0" * 23, "17976931348623157" + "0" * 292]
    assert [float(g) for g in got] == values


def test_scale_settings_bound_partitions():
    from starloom.session import scale_settings

    small = scale_settings(10 << 20)
    huge = scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(huge["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from starloom.plans import ingest, learning, photometry
    from starloom.sources.tables import read_table

    def snapshot():
        nights = sorted(photometry.band_night_summary(spark, sf0001).select("night", "band", "n_ccd_visits").collect())
        after = ingest.incremental_landing_ingest(spark, sf0001).count()
        held = learning.held_out_ids(read_table(spark, sf0001, "object_truth")).count()
        return nights, after, held

    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_chi_square_is_exact_for_equal_and_large_fluxes(spark):
    rows = [(1, "r", 123456.789, 0.001)] * 7 + [(2, "r", 1e9 + i, 1.0) for i in range(4)] + [(3, "g", 1.0, 1e-170)] * 2
    from starloom.plans.photometry import chi2

    got = {r.object_id: r.chi2 for r in chi2(spark.createDataFrame(rows, "object_id long, band string, psf_flux double, psf_flux_err double")).collect()}
    assert got == {1: 0.0, 2: 5.0}


def test_ellipticity_bins_use_every_digit(spark):
    from starloom.plans.catalog import ellipticity_bins

    texts = ["0.16999999999999998", "-0.00000000000000001", "0.17"]
    rows = spark.createDataFrame([(t, float(t)) for t in texts], "ue1_sg_text string, ue1_sg double")
    assert {r["bin"]: r.n_objects for r in ellipticity_bins(rows).collect()} == {16: 1, -1: 1, 17: 1}


def test_field_profile_has_a_row_for_unreached_positions(spark):
    from starloom.plans.catalog import field_profile

    rows = {r.position: r.n_present for r in field_profile(lines_df(spark, ["1,2"])).collect()}
    assert len(rows) == 56 and rows[2] == 1 and rows[56] == 0


def test_long_chains_are_one_component(spark):
    import random

    from starloom.operators.components import connected_components

    ids = random.Random(1).sample(range(1000), 300)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (2000, 2000)], "a long, b long")
    labels = {r.vertex: r.label for r in connected_components(links).collect()}
    assert len(labels) == 301 and {v for k, v in labels.items() if k < 1000} == {min(ids)} and labels[2000] == 2000


def test_lines_of_one_bright_object_are_joined_by_several_tasks(spark):
    lines = [("/f", n, f" 07;{n};{n}.50;1") for n in range(1, 401)] + [("/f", 401, "8;1;2;3"), ("/f", 402, "x;1;2;3"), ("/f", 403, "9;1;2")]
    forced = spark.createDataFrame(lines, "path string, line_no int, line string")
    objects = spark.createDataFrame([(7, 1.0, 2.0), (9, 3.0, 4.0)], "object_id long, ra double, decl double")
    joined = measurements.forced_with_current_objects(forced, objects.hint("merge"))
    rows = joined.withColumn("task", F.spark_partition_id())
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = rows.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r.task for r in found if r.object_id == 7}) > 1
    want = [("/f", n, 7, f"{n}.50", 1.0, 2.0) for n in range(1, 401)] + [("/f", 403, 9, "2", 3.0, 4.0)]
    assert sorted(tuple(r)[:6] for r in found) == want
