"""Measurements counted by night, band and detector, with every subtotal.

Distinct objects are kept as sketches of fixed size, one per night, band and detector. Sketches
merge, so any subtotal, and later any set of nights, is estimated without reading measurements again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.photometry import night_of
from starloom.plans.photometry import visit_rows
from starloom.plans.sql_rules import visit_rows_cte
from starloom.session import scratch_path
from starloom.sinks.text import write_table
from starloom.sources.tables import read_table

DIMENSIONS = ["night", "band", "detector"]
#: Logarithm of a sketch's size: estimates are off by about 0.8%, and by less than 5% in every row.
SKETCH_SIZE = 14


def cells(rows: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    """(night, band, detector, n_measurements, objects): objects is a sketch of the distinct ones."""
    detectors = ccd_visit.select("ccd_visit_id", "detector")
    named = rows.join(detectors, "ccd_visit_id").select(
        night_of(F.col("obs_start")).alias("night"), F.coalesce("band", F.lit("unknown")).alias("band"), "detector", "object_id"
    )
    return named.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n_measurements"), F.hll_sketch_agg("object_id", F.lit(SKETCH_SIZE)).alias("objects"))


def subtotals(stored: DataFrame) -> DataFrame:
    """The cube over stored cells: null in a column stands for all its values together."""
    merged = stored.cube(*DIMENSIONS).agg(F.sum("n_measurements").alias("n_measurements"), F.hll_union_agg("objects").alias("objects"))
    return merged.select(*DIMENSIONS, "n_measurements", F.hll_sketch_estimate("objects").cast("double").alias("n_objects_est"))


def measurement_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube, as written from stored cells."""
    out = scratch_path(spark, "measurement-cube")
    write_table(cells(visit_rows(spark, tables_dir), read_table(spark, tables_dir, "ccd_visit")), f"{out}/cells")
    write_table(subtotals(spark.read.parquet(f"{out}/cells")), f"{out}/cube")
    return spark.read.parquet(f"{out}/cube")


#: The exact counts that the estimates stand for.
MEASUREMENT_CUBE_SQL = f"""
WITH {visit_rows_cte()},
m AS (SELECT CAST(r.obs_start - INTERVAL 12 HOUR AS DATE) AS night, coalesce(r.band, 'unknown') AS band, detector, object_id
      FROM vrows r JOIN ccd_visit USING (ccd_visit_id))
SELECT night, band, detector, count(*) AS n_measurements, CAST(count(DISTINCT object_id) AS DOUBLE) AS n_objects_est
FROM m GROUP BY CUBE (night, band, detector)"""
