"""The building blocks of the three core jobs, one query each, over a release folder.

Each function exercises one operator on the release tables: reading lines, reading
positional fields, the whole-file view, writing text, projections, formatting, the three
filters, the text join, counts, per-file sums, previews and cached reuse, and the three
jobs end to end (their written output read back). Sinks and jobs write into fresh
folders under the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import keep_rows
from starloom.operators.validity import id_passes, join_lines, ra_passes, ue1_passes, wide_selection_lines
from starloom.plans import export, files, selection
from starloom.plans.sql_rules import SOURCE_TABLE_CTE, join_side_cte, wide_selection_cte
from starloom.session import scratch_path
from starloom.sinks.text import write_lines
from starloom.sources.tables import read_landed_files, read_lines


def _forced(spark, tables_dir):
    return read_lines(spark, tables_dir, "forced_source")


def _objects(spark, tables_dir):
    return read_lines(spark, tables_dir, "object")


def _wide(spark, tables_dir):
    return read_lines(spark, tables_dir, "object_wide")


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forced-photometry line as text, blank lines included."""
    return _forced(spark, tables_dir).select(F.col("line").alias("value"))


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines as positional text fields 1-3 (lines with fewer fields are set aside)."""
    return export.objects_keyed(_objects(spark, tables_dir))


def scan_whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source-table file as one value; its path, size in characters and MD5 of the content."""
    contents = files.file_contents(read_lines(spark, tables_dir, "source_table"), read_landed_files(spark, tables_dir, "source_table"))
    return contents.select("path", "n_chars", F.md5("content").alias("content_md5"))


def sink_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids passing the id test written as text into a new folder, read back."""
    out = scratch_path(spark, "sink_text")
    write_lines(selection.ids_above(_wide(spark, tables_dir)), "object_id", out)
    return spark.read.text(out)


def project_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.wide_fields(_wide(spark, tables_dir)).select("object_id")


def project_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.wide_fields(_wide(spark, tables_dir)).select("object_id", "ra_ps", "ue1_sg")


def project_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.forced_keyed(_forced(spark, tables_dir))


def project_key_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = export.objects_keyed(_objects(spark, tables_dir))
    return keyed.select("deep_source_id", F.concat_ws(";", "ra", "decl").alias("ra_decl"))


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.joined_records(_forced(spark, tables_dir), _objects(spark, tables_dir)).select(F.col("record").alias("value"))


def format_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_sums(spark, tables_dir).select(F.col("report").alias("value"))


def _selected(spark, tables_dir, test, column):
    return keep_rows(wide_selection_lines(_wide(spark, tables_dir)), F.col("valid") & test, [column])


def filter_id_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _selected(spark, tables_dir, id_passes(), "object_id")


def filter_measure_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _selected(spark, tables_dir, ra_passes(), "ra_ps")


def filter_open_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _selected(spark, tables_dir, ue1_passes(), "ue1_sg")


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.joined_records(_forced(spark, tables_dir), _objects(spark, tables_dir)).select(*export.EXPORT_COLUMNS)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _forced(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def sum_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_sums(spark, tables_dir).select("path", "total")


def count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed_files(spark, tables_dir, "source_table").agg(F.count(F.lit(1)).alias("n_files"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.join_preview(spark, tables_dir)


def cache_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ellipticity projection kept in memory (spilling to disk), read twice, then released:
    the open-range count and the number of valid lines it came from."""
    ue1 = selection.wide_fields(_wide(spark, tables_dir)).select("ue1_sg").persist()
    try:
        n = ue1.where(ue1_passes()).count()
        n_valid = ue1.count()
    finally:
        ue1.unpersist()
    return spark.createDataFrame([(n, n_valid)], "n bigint, n_valid bigint")


def job_catalog_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection job run end to end; its reported counts."""
    report = selection.run_catalog_selection(_wide(spark, tables_dir), scratch_path(spark, "ids"), scratch_path(spark, "rejected"))
    return spark.createDataFrame([(report.n_id, report.n_ra, report.n_ue1)], "n_id bigint, n_ra bigint, n_ue1 bigint")


def job_file_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file sums job run end to end; the report lines it wrote."""
    out = scratch_path(spark, "file_sums")
    files.run_file_sums(
        read_lines(spark, tables_dir, "source_table"), read_landed_files(spark, tables_dir, "source_table"),
        out, scratch_path(spark, "rejected"),
    )
    return spark.read.text(out)


def job_join_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join export job run end to end; the records it wrote."""
    out = scratch_path(spark, "join_export")
    export.run_join_export(_forced(spark, tables_dir), _objects(spark, tables_dir), out, scratch_path(spark, "rejected"))
    return spark.read.text(out)


# Reference SQL (DuckDB, tables as views under their own names).

_JOINED = f"""
WITH {join_side_cte("forced", "forced_source_lines", {"psf_flux": 3})},
{join_side_cte("objects", "object_lines", {"ra": 2, "decl": 3})}"""

SCAN_TEXT_LINES_SQL = "SELECT line AS value FROM forced_source_lines"

SCAN_DELIMITED_SQL = f"""
WITH {join_side_cte("objects", "object_lines", {"ra": 2, "decl": 3})}
SELECT deep_source_id, ra, decl FROM objects"""

SCAN_WHOLE_FILES_SQL = """
SELECT l.path, coalesce(sum(length(s.line) + 1), 0) AS n_chars,
       md5(coalesce(string_agg(s.line || chr(10), '' ORDER BY s.line_no), '')) AS content_md5
FROM landed_files l LEFT JOIN source_table_lines s USING (path) WHERE l.dataset = 'source_table' GROUP BY l.path"""

SINK_TEXT_SQL = f"""
WITH {wide_selection_cte()}
SELECT CAST(object_id AS VARCHAR) AS value FROM wide WHERE valid AND object_id > 433327840000000"""

PROJECT_ID_SQL = f"WITH {wide_selection_cte()} SELECT object_id FROM wide WHERE valid"

PROJECT_MEASURE_SQL = f"WITH {wide_selection_cte()} SELECT object_id, ra_ps, ue1_sg FROM wide WHERE valid"

PROJECT_KEY_VALUE_SQL = f"""
WITH {join_side_cte("forced", "forced_source_lines", {"psf_flux": 3})}
SELECT deep_source_id, psf_flux FROM forced"""

PROJECT_KEY_PACKED_SQL = f"""
WITH {join_side_cte("objects", "object_lines", {"ra": 2, "decl": 3})}
SELECT deep_source_id, ra || ';' || decl AS ra_decl FROM objects"""

FORMAT_RECORDS_SQL = f"""{_JOINED}
SELECT concat_ws(';', deep_source_id, psf_flux, ra, decl) AS value FROM forced JOIN objects USING (deep_source_id)"""

FORMAT_FILE_REPORT_SQL = f"""
WITH {SOURCE_TABLE_CTE},
sums AS (SELECT path, sum(adu::HUGEINT) AS total FROM src WHERE valid GROUP BY path)
SELECT l.path || ': sum of values 2d field = ' || CAST(coalesce(total, 0) AS VARCHAR) AS value
FROM landed_files l LEFT JOIN sums USING (path) WHERE l.dataset = 'source_table'"""

FILTER_ID_ABOVE_SQL = f"WITH {wide_selection_cte()} SELECT object_id FROM wide WHERE valid AND object_id > 433327840000000"

FILTER_MEASURE_ABOVE_SQL = f"WITH {wide_selection_cte()} SELECT ra_ps FROM wide WHERE valid AND ra_ps > 90 AND NOT isnan(ra_ps)"

FILTER_OPEN_RANGE_SQL = f"WITH {wide_selection_cte()} SELECT ue1_sg FROM wide WHERE valid AND ue1_sg > 0.17 AND ue1_sg < 0.18"

JOIN_INNER_SQL = f"""{_JOINED}
SELECT deep_source_id, psf_flux, ra, decl FROM forced JOIN objects USING (deep_source_id)"""

COUNT_ROWS_SQL = "SELECT count(*) AS n FROM forced_source_lines"

SUM_PER_FILE_SQL = f"""
WITH {SOURCE_TABLE_CTE},
sums AS (SELECT path, sum(adu::HUGEINT) AS total FROM src WHERE valid GROUP BY path)
SELECT l.path, CAST(coalesce(total, 0) AS DECIMAL(38,0)) AS total
FROM landed_files l LEFT JOIN sums USING (path) WHERE l.dataset = 'source_table'"""

COUNT_FILES_SQL = "SELECT count(*) AS n_files FROM landed_files WHERE dataset = 'source_table'"

PREVIEW_ROWS_SQL = f"""{_JOINED}
SELECT deep_source_id, psf_flux, ra, decl FROM forced JOIN objects USING (deep_source_id)
ORDER BY deep_source_id COLLATE "C", psf_flux COLLATE "C", ra COLLATE "C", decl COLLATE "C" LIMIT 3"""

CACHE_REUSE_SQL = f"""
WITH {wide_selection_cte()}
SELECT count(*) FILTER (ue1_sg > 0.17 AND ue1_sg < 0.18) AS n, count(*) AS n_valid FROM wide WHERE valid"""

JOB_CATALOG_SELECTION_SQL = f"""
WITH {wide_selection_cte()}
SELECT count(*) FILTER (valid AND object_id > 433327840000000) AS n_id,
       count(*) FILTER (valid AND ra_ps > 90 AND NOT isnan(ra_ps)) AS n_ra,
       count(*) FILTER (valid AND ue1_sg > 0.17 AND ue1_sg < 0.18) AS n_ue1
FROM wide"""

JOB_FILE_SUMS_SQL = FORMAT_FILE_REPORT_SQL

JOB_JOIN_EXPORT_SQL = FORMAT_RECORDS_SQL
