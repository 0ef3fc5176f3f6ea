"""Incremental ingest of forced photometry: only files landed after the last processed
time, with a commit ledger so a stopped run resumes without losing or repeating a file.

Each run writes its rows under a fresh batch folder and only then records the batch and
its files in the ledger. Readers see rows of recorded batches only, so a run stopped
between the two writes leaves an invisible folder, and its files are simply taken again
by the next run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.operators.validity import forced_measurement_lines
from starloom.plans.measurements import MEASUREMENT_KEY
from starloom.plans.sql_rules import as_digits, as_finite
from starloom.sources.tables import read_lines
from starloom.operators.rows import keep_valid

DEFAULT_CUTOFF = "2026-06-01T00:00:00Z"
ROW_COLUMNS = ["path", "line_no", *MEASUREMENT_KEY]


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Valid forced lines as typed rows with their path and line number, repeats kept."""
    return keep_valid(forced_measurement_lines(lines), ROW_COLUMNS)


def landed_after(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows of files landed strictly after `cutoff` (UTC)."""
    return parsed_rows(lines.where(F.col("modified_at") > F.lit(cutoff).cast("timestamp")))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass
class IngestRun:
    batch: str | None
    n_files: int


def ingest_new_files(
    spark: SparkSession, lines: DataFrame, files: DataFrame, table_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> IngestRun:
    """Append the rows of files landed after `cutoff` and not yet in the ledger."""
    ledger = _read_or_none(spark, f"{table_dir}/ledger")
    todo = files.where(F.col("modified_at") > F.lit(cutoff).cast("timestamp")).select("path", "modified_at")
    if ledger is not None:
        todo = todo.join(ledger.select("path"), "path", "left_anti")
    todo = todo.cache()
    n_files = todo.count()
    if n_files == 0:
        todo.unpersist()
        return IngestRun(batch=None, n_files=0)
    batch = uuid.uuid4().hex
    rows = parsed_rows(lines.join(todo.select("path"), "path", "left_semi"))
    rows.write.mode("errorifexists").parquet(f"{table_dir}/rows/batch={batch}")
    todo.withColumn("batch", F.lit(batch)).write.mode("errorifexists").parquet(f"{table_dir}/ledger/batch={batch}")
    todo.unpersist()
    return IngestRun(batch=batch, n_files=n_files)


def ingested_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of committed batches only."""
    ledger = _read_or_none(spark, f"{table_dir}/ledger")
    rows = _read_or_none(spark, f"{table_dir}/rows")
    if ledger is None or rows is None:
        return spark.createDataFrame([], "path string, line_no int, object_id bigint, ccd_visit_id bigint, "
                                     "psf_flux double, psf_flux_err double, flags int")
    committed = ledger.select("batch").distinct()
    return rows.join(committed, "batch", "left_semi").select(*ROW_COLUMNS)


def incremental_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_after(read_lines(spark, tables_dir, "forced_source"))


# Reference SQL (DuckDB, tables as views under their own names).

INCREMENTAL_LANDING_INGEST_SQL = f"""
WITH fm0 AS (SELECT path, line_no, modified_at, string_split(line, ';') AS f FROM forced_source_lines),
fm1 AS (
  SELECT path, line_no, {as_digits('f[1]')} AS object_id, {as_digits('f[2]')} AS ccd_visit_id,
         {as_finite('f[3]')} AS psf_flux, {as_finite('f[4]')} AS psf_flux_err, {as_digits('f[5]', 'INTEGER')} AS flags
  FROM fm0 WHERE len(f) >= 5 AND modified_at > TIMESTAMPTZ '{DEFAULT_CUTOFF}')
SELECT * FROM fm1 WHERE object_id IS NOT NULL AND ccd_visit_id IS NOT NULL AND psf_flux IS NOT NULL
                    AND psf_flux_err IS NOT NULL AND flags IS NOT NULL"""
