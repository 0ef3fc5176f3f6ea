"""Incremental ingest: rows after the cutoff, and resuming after a stop loses and repeats nothing."""

from pyspark.sql import functions as F

from compare import assert_same_rows
from starloom.plans import ingest
from starloom.sources.tables import read_landed_files, read_lines


def test_matches_reference_sql(spark, sf001):
    assert_same_rows(ingest.incremental_landing_ingest(spark, sf001), sf001, ingest.INCREMENTAL_LANDING_INGEST_SQL, digits=None)


def test_resume_after_stop_yields_each_row_once(spark, sf001, workdir):
    lines = read_lines(spark, sf001, "forced_source")
    files = read_landed_files(spark, sf001, "forced_source")
    table = f"{workdir}/table"
    after = files.where(F.col("modified_at") > F.lit(ingest.DEFAULT_CUTOFF).cast("timestamp"))
    first = after.orderBy("modified_at", "path").limit(1)
    # First run sees only the earliest new file, as if the others had not landed yet.
    run1 = ingest.ingest_new_files(spark, lines, first, table)
    assert run1.n_files == 1
    # A stopped run: rows written but the ledger never recorded, so they stay invisible.
    stray = ingest.parsed_rows(lines.join(after.select("path"), "path", "left_semi"))
    stray.write.parquet(f"{table}/rows/batch=stopped")
    run2 = ingest.ingest_new_files(spark, lines, files, table)
    assert run2.n_files == after.count() - 1
    run3 = ingest.ingest_new_files(spark, lines, files, table)
    assert run3.n_files == 0
    got = ingest.ingested_rows(spark, table)
    expected = ingest.landed_after(lines)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
