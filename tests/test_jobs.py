"""End-to-end jobs: what they write, what they refuse and what they report."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.plans import catalog, export, files, measurements, selection, upsert
from starloom.sources.tables import read_landed_files, read_lines, read_table


def test_catalog_selection_writes_ids_and_observes_counts(spark, sf001, workdir):
    lines = read_lines(spark, sf001, "object_wide")
    report = selection.run_catalog_selection(lines, f"{workdir}/ids", f"{workdir}/rejected")
    expected = selection.catalog_selection(spark, sf001).first().asDict()
    assert report.__dict__ == expected
    ids = spark.read.text(f"{workdir}/ids")
    assert ids.count() == report.n_id
    assert ids.where(~F.col("value").rlike("^[0-9]+$")).count() == 0
    wanted = selection.wide_catalog_fields(spark, sf001).where(F.col("object_id") > 433327840000000)
    assert ids.select(F.col("value").cast("bigint").alias("object_id")).exceptAll(wanted.select("object_id")).count() == 0
    rejected = spark.read.parquet(f"{workdir}/rejected")
    assert rejected.count() == report.n_rejected
    assert set(rejected.columns) >= {"path", "line_no"}


def test_catalog_selection_refuses_existing_output(spark, sf001, workdir):
    lines = read_lines(spark, sf001, "object_wide")
    spark.createDataFrame([("x",)], "value string").write.text(f"{workdir}/ids")
    with pytest.raises(AnalysisException):
        selection.run_catalog_selection(lines, f"{workdir}/ids", f"{workdir}/rejected")


def test_file_sums_job_writes_one_report_line_per_file(spark, sf001, workdir):
    lines = read_lines(spark, sf001, "source_table")
    landed = read_landed_files(spark, sf001, "source_table")
    report = files.run_file_sums(lines, landed, f"{workdir}/report", f"{workdir}/rejected")
    assert report.n_files == landed.count()
    written = sorted(r["value"] for r in spark.read.text(f"{workdir}/report").collect())
    assert written == sorted(r["report"] for r in files.file_sums(spark, sf001).collect())
    assert spark.read.parquet(f"{workdir}/rejected").count() == files.total_adu_sum(spark, sf001).first()["n_rejected"]


def test_join_export_job_reports_counts_and_preview(spark, sf001, workdir):
    forced = read_lines(spark, sf001, "forced_source")
    objects = read_lines(spark, sf001, "object")
    report = export.run_join_export(forced, objects, f"{workdir}/records", f"{workdir}/rejected")
    assert report.n_forced_lines == forced.count()
    assert report.n_object_lines == objects.count()
    records = spark.read.text(f"{workdir}/records")
    assert records.count() == report.n_joined == export.join_export(spark, sf001).count()
    assert len(report.preview) == 3
    assert all(len(p.split(";")) >= 4 for p in report.preview)


def test_nightly_table_overwrites_only_rewritten_nights(spark, sf001, workdir):
    rows = measurements.measurements_by_night_table(spark, sf001)
    path = f"{workdir}/nightly"
    measurements.write_nightly_table(rows, path)
    measurements.write_nightly_table(rows, path)
    assert spark.read.parquet(path).count() == rows.count()
    one_night = rows.select("night").orderBy("night").first()["night"]
    measurements.write_nightly_table(rows.where(F.col("night") == F.lit(one_night)), path)
    assert spark.read.parquet(path).count() == rows.count()
    assert sorted(spark.read.parquet(path).columns) == sorted(rows.columns)
    import os

    nights = [d for d in os.listdir(path) if d.startswith("night=")]
    assert len(nights) == rows.select("night").distinct().count()
    assert all(b.startswith("band=") for b in os.listdir(os.path.join(path, nights[0])) if not b.startswith("."))


def test_rewriting_a_night_removes_a_band_it_no_longer_has(spark, sf0001, workdir):
    rows = measurements.measurements_by_night_table(spark, sf0001)
    nights = [r["night"] for r in rows.select("night").distinct().orderBy("night").limit(2).collect()]
    rows = rows.where(F.col("night").isin(nights))
    path = f"{workdir}/nightly"
    measurements.write_nightly_table(rows.withColumn("band", F.lit("unknown")), path)
    first = rows.where(F.col("night") == F.lit(nights[0])).withColumn("band", F.lit("g"))
    measurements.write_nightly_table(first, path)
    found = {(r["night"], r["band"]) for r in spark.read.parquet(path).select("night", "band").distinct().collect()}
    assert found == {(nights[0], "g"), (nights[1], "unknown")}
    assert spark.read.parquet(path).count() == rows.count()


def test_selected_export_writes_records(spark, sf001, workdir):
    measurements.write_selected_export(read_lines(spark, sf001, "object_wide"), read_lines(spark, sf001, "forced_source"), f"{workdir}/sel")
    assert spark.read.text(f"{workdir}/sel").count() == measurements.selected_objects_export(spark, sf001).count()
    with pytest.raises(AnalysisException):
        measurements.write_selected_export(read_lines(spark, sf001, "object_wide"), read_lines(spark, sf001, "forced_source"), f"{workdir}/sel")


def test_measurement_table_and_set_aside(spark, sf001, workdir):
    forced = read_lines(spark, sf001, "forced_source")
    measurements.write_measurements(forced, f"{workdir}/m", f"{workdir}/bad")
    assert spark.read.parquet(f"{workdir}/m").count() == measurements.forced_source_to_table(spark, sf001).count()
    bad = spark.read.parquet(f"{workdir}/bad")
    assert {"path", "line_no", "line"} <= set(bad.columns)
    assert bad.count() > 0


def test_object_upsert_is_incremental_and_idempotent(spark, sf001, workdir):
    lines = read_lines(spark, sf001, "object")
    table = f"{workdir}/objects"
    paths = sorted(r["path"] for r in lines.select("path").distinct().collect())
    # Deliveries arrive file by file; the last run repeats everything.
    for i in range(1, len(paths) + 1):
        upsert.upsert_objects(spark, lines.where(F.col("path").isin(paths[:i])), table)
    assert upsert.upsert_objects(spark, lines, table) is None
    got = upsert.current_table(spark, table)
    expected = catalog.object_catalog_upsert(spark, sf001)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    assert spark.read.parquet(f"{table}/ignored").count() > 0


def test_upsert_snapshot_without_commit_is_ignored(spark, sf001, workdir):
    lines = read_lines(spark, sf001, "object")
    table = f"{workdir}/objects"
    upsert.upsert_objects(spark, lines, table)
    before = upsert.current_table(spark, table)
    # A snapshot written by a run that stopped before its commit.
    before.limit(3).withColumn("modified_at", F.current_timestamp()).write.parquet(f"{table}/snapshots/batch=stopped")
    assert upsert.current_table(spark, table).count() == before.count()


@pytest.mark.parametrize("job", ["selection", "sums"])
def test_jobs_read_their_lines_once(spark, sf0001, workdir, job):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    lines = read_lines(spark, sf0001, "object_wide" if job == "selection" else "source_table")
    watched = lines.mapInPandas(counted, lines.schema)
    if job == "selection":
        selection.run_catalog_selection(watched, f"{workdir}/ids", f"{workdir}/rejected")
    else:
        files.run_file_sums(watched, read_landed_files(spark, sf0001, "source_table"), f"{workdir}/report", f"{workdir}/rejected")
    assert read.value == lines.count()
