"""Published tables and text exports hold exactly the rows of their plans."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import catalog, ingest, measurements, publish
from starloom.sources.tables import read_lines

PAIRS = [
    (publish.wide_catalog_table, catalog.wide_catalog_to_table),
    (publish.upserted_objects, catalog.object_catalog_upsert),
    (publish.object_records_export, catalog.current_objects_text_export),
    (publish.measurement_table, measurements.forced_source_to_table),
    (publish.selected_measurements_export, measurements.selected_objects_export),
    (publish.nightly_table, measurements.measurements_by_night_table),
    (publish.ingested_landing, ingest.incremental_landing_ingest),
]


@pytest.mark.parametrize("job, plan", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_writes_the_rows_of_its_plan(spark, sf0001, job, plan):
    written, expected = job(spark, sf0001), plan(spark, sf0001)
    assert written.dtypes == expected.dtypes
    assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty()


def test_wide_catalog_sets_rejected_lines_aside_with_a_reason(spark, sf0001, workdir):
    publish.write_wide_catalog(read_lines(spark, sf0001, "object_wide"), f"{workdir}/table", f"{workdir}/rejected")
    rejected = spark.read.parquet(f"{workdir}/rejected")
    assert rejected.columns == ["path", "line_no", "line", "reason"]
    assert rejected.count() > 0 and rejected.where(F.col("reason").isNull()).isEmpty()
