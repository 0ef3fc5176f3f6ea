"""Catalog selection over the wide object catalog.

Three independent tests are applied to every valid line: object id above a threshold,
right ascension above 90 degrees (NaN never passes) and the u-band ellipticity
component in an open range. All counts come from one aggregate over one scan; the
selection job also writes the passing ids and sets rejected lines aside, from that same scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.plans.sql_rules import wide_selection_cte
from starloom.operators.validity import id_passes, ra_passes, ue1_passes, wide_selection_lines
from starloom.session import Scratch
from starloom.sinks.text import refuse_existing, write_lines, write_set_aside
from starloom.sources.tables import read_landed_files, read_lines
from starloom.operators.rows import keep_rows, keep_valid


def _count_exprs():
    valid = F.col("valid")
    return [
        F.count_if(valid & id_passes()).alias("n_id"),
        F.count_if(valid & ra_passes()).alias("n_ra"),
        F.count_if(valid & ue1_passes()).alias("n_ue1"),
        F.count_if(~valid).alias("n_rejected"),
    ]


def selection_counts(lines: DataFrame) -> DataFrame:
    """One row: n_id, n_ra, n_ue1 and n_rejected, each line counted each time it occurs."""
    return wide_selection_lines(lines).agg(*_count_exprs())


def wide_fields(lines: DataFrame) -> DataFrame:
    """Typed id, right ascension and ellipticity of every valid line (-1 for empty)."""
    return keep_valid(wide_selection_lines(lines), ["path", "line_no", "object_id", "ra_ps", "ue1_sg"])


def selection_counts_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The selection counts per landed file, files without valid lines included with zeros."""
    per_path = (
        wide_selection_lines(lines)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_lines"), *_count_exprs())
    )
    cols = ["n_lines", "n_id", "n_ra", "n_ue1", "n_rejected"]
    return files.select("path").join(per_path, "path", "left").select(
        "path", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def ids_above(lines: DataFrame) -> DataFrame:
    """The ids the selection writes: one row per valid line passing the id test, repeats
    kept, with the text line as written (plain decimal)."""
    passing = keep_rows(wide_selection_lines(lines), F.col("valid") & id_passes(), ["object_id"])
    return passing.select("object_id", F.col("object_id").cast("string").alias("value"))


@dataclass
class SelectionReport:
    n_id: int
    n_ra: int
    n_ue1: int
    n_rejected: int


def run_catalog_selection(lines: DataFrame, ids_out: str, rejected_out: str) -> SelectionReport:
    """Write the ids passing the id test as text (one plain integer per line, repeats kept),
    set rejected lines aside, and return the three counts.

    The catalog is scanned once: the rows that either output needs are staged while the counts
    are observed, and both outputs are written from the staged rows. An existing output folder
    is refused before any work.
    """
    refuse_existing(lines.sparkSession, ids_out, rejected_out)
    observation = Observation("catalog_selection")
    observed = wide_selection_lines(lines).observe(observation, *_count_exprs())
    selected, set_aside = F.col("valid") & id_passes(), F.col("reason").isNotNull()
    traced = [c for c in ("path", "line_no", "line", "reason") if c in observed.columns]
    needed = observed.select(
        (selected | set_aside).alias("needed"), F.when(selected, F.col("object_id")).alias("object_id"), *[F.when(set_aside, F.col(c)).alias(c) for c in traced]
    )
    scratch = Scratch(lines.sparkSession, "catalog-selection")
    staged = scratch.write(keep_rows(needed, "needed"))
    counts = observation.get
    write_lines(staged.where("object_id is not null"), "object_id", ids_out)
    write_set_aside(staged.where("reason is not null"), rejected_out)
    scratch.drop_all_but(0)
    return SelectionReport(**{k: int(counts[k]) for k in ("n_id", "n_ra", "n_ue1", "n_rejected")})


# Queries over a release folder.


def catalog_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection_counts(read_lines(spark, tables_dir, "object_wide"))


def wide_catalog_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_fields(read_lines(spark, tables_dir, "object_wide"))


def selected_ids_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ids_above(read_lines(spark, tables_dir, "object_wide"))


def selection_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection_counts_by_file(
        read_lines(spark, tables_dir, "object_wide"), read_landed_files(spark, tables_dir, "object_wide")
    )


# Reference SQL (DuckDB, tables as views under their own names).

CATALOG_SELECTION_SQL = f"""
WITH {wide_selection_cte()}
SELECT count(*) FILTER (valid AND object_id > 433327840000000) AS n_id,
       count(*) FILTER (valid AND ra_ps > 90 AND NOT isnan(ra_ps)) AS n_ra,
       count(*) FILTER (valid AND ue1_sg > 0.17 AND ue1_sg < 0.18) AS n_ue1,
       count(*) FILTER (NOT valid) AS n_rejected
FROM wide"""

WIDE_CATALOG_FIELDS_SQL = f"""
WITH {wide_selection_cte()}
SELECT path, line_no, object_id, ra_ps, ue1_sg FROM wide WHERE valid"""

SELECTED_IDS_EXPORT_SQL = f"""
WITH {wide_selection_cte()}
SELECT object_id, CAST(object_id AS VARCHAR) AS value FROM wide WHERE valid AND object_id > 433327840000000"""

SELECTION_COUNTS_PER_FILE_SQL = f"""
WITH {wide_selection_cte()},
per AS (
  SELECT path, count(*) AS n_lines,
         count(*) FILTER (valid AND object_id > 433327840000000) AS n_id,
         count(*) FILTER (valid AND ra_ps > 90 AND NOT isnan(ra_ps)) AS n_ra,
         count(*) FILTER (valid AND ue1_sg > 0.17 AND ue1_sg < 0.18) AS n_ue1,
         count(*) FILTER (NOT valid) AS n_rejected
  FROM wide GROUP BY path)
SELECT l.path, coalesce(n_lines, 0) AS n_lines, coalesce(n_id, 0) AS n_id, coalesce(n_ra, 0) AS n_ra,
       coalesce(n_ue1, 0) AS n_ue1, coalesce(n_rejected, 0) AS n_rejected
FROM landed_files l LEFT JOIN per USING (path) WHERE l.dataset = 'object_wide'"""
