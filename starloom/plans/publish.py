"""Jobs that publish tables and text exports from a release folder.

Each query runs its job into a fresh folder under the shared checkpoint folder and returns
the rows that the job wrote, so what a reader of the output sees is what is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import keep_rejected
from starloom.operators.validity import wide_table_lines
from starloom.plans import catalog, ingest, measurements, upsert
from starloom.session import materialize, scratch_path
from starloom.sinks.text import write_lines, write_set_aside, write_table
from starloom.sources.tables import read_landed_files, read_lines, read_table


def write_wide_catalog(lines: DataFrame, table_out: str, rejected_out: str) -> None:
    """Write the typed wide catalog, and set rejected lines aside (path, line_no, line, reason)."""
    write_table(catalog.wide_objects(lines), table_out)
    write_set_aside(keep_rejected(wide_table_lines(lines)), rejected_out)


def write_object_records(lines: DataFrame, out: str) -> None:
    """Write the current object catalog as text in the narrow export layout."""
    write_lines(catalog.object_records(catalog.current_objects(lines, keep_text=True)), "record", out)


def wide_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed wide catalog, one row per object."""
    out = scratch_path(spark, "wide-catalog")
    write_wide_catalog(read_lines(spark, tables_dir, "object_wide"), f"{out}/objects", f"{out}/rejected")
    return spark.read.parquet(f"{out}/objects")


def upserted_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current object table after all deliveries were merged into it."""
    out = scratch_path(spark, "objects")
    upsert.upsert_objects(spark, read_lines(spark, tables_dir, "object"), out)
    merged = upsert.current_table(spark, out)
    if merged is None:  # no delivery had a valid line
        return catalog.object_catalog_upsert(spark, tables_dir)
    return merged


def object_records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text records of the current object catalog, with the id each begins with."""
    out = f"{scratch_path(spark, 'object-records')}/records"
    write_object_records(read_lines(spark, tables_dir, "object"), out)
    record = F.col("value")
    return spark.read.text(out).select(F.substring_index(record, ";", 1).cast("bigint").alias("object_id"), record.alias("record"))


def measurement_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed measurement table of the forced photometry."""
    out = scratch_path(spark, "measurements")
    measurements.write_measurements(read_lines(spark, tables_dir, "forced_source"), f"{out}/table", f"{out}/rejected")
    return spark.read.parquet(f"{out}/table")


def selected_measurements_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of the selected objects, with the text record written for each."""
    chosen = materialize(measurements.selected_objects_export(spark, tables_dir), "selected")
    write_lines(chosen, "record", f"{scratch_path(spark, 'selected-records')}/records")
    return chosen


def nightly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table split into folders by night and band."""
    out = f"{scratch_path(spark, 'nightly')}/table"
    rows = measurements.nightly_rows(
        measurements.measurements(read_lines(spark, tables_dir, "forced_source")), read_table(spark, tables_dir, "ccd_visit")
    )
    measurements.write_nightly_table(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def ingested_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that an ingest run appends for the files landed after the last processed time."""
    out = scratch_path(spark, "ingest")
    lines, files = read_lines(spark, tables_dir, "forced_source"), read_landed_files(spark, tables_dir, "forced_source")
    ingest.ingest_new_files(spark, lines, files, out)
    return ingest.ingested_rows(spark, out)
