"""How faint the survey reaches in each band across the sky."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.photometry import AB_ZERO_POINT_NJY
from starloom.functions.sky import wrap_ra
from starloom.plans.catalog import current_objects
from starloom.plans.photometry import GROUP, visit_rows
from starloom.plans.sql_rules import current_objects_cte, visit_rows_cte
from starloom.sources.tables import read_lines

CELL = ["ra_cell", "decl_cell", "band"]


def object_depths(rows: DataFrame, sigma: float = 5.0) -> DataFrame:
    """Per object and band, the magnitude that all its measurements together detect at `sigma`.

    Errors are first brought to the flux scale of nJy by their visit's zero point."""
    scale = F.pow(F.lit(10.0), (F.col("zero_point") - F.lit(AB_ZERO_POINT_NJY)) / 2.5)
    inverse = scale / F.col("psf_flux_err")
    measured = rows.where(F.col("band").isNotNull() & (F.col("psf_flux_err") > 0))
    sums = measured.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.sum(inverse * inverse).alias("weight"))
    depth = F.lit(AB_ZERO_POINT_NJY - 2.5 * math.log10(sigma)) + 1.25 * F.log10("weight")
    return sums.select(*GROUP, "n", depth.alias("depth"))


def depth_map(depths: DataFrame, objects: DataFrame) -> DataFrame:
    """Median depth of the objects in each one-degree cell and band.

    The median comes from ranks within a cell, a sort that spills to disk, so a crowded cell
    needs no more memory than another."""
    cells = objects.select("object_id", F.floor(wrap_ra(F.col("ra"))).cast("int").alias("ra_cell"), F.floor("decl").cast("int").alias("decl_cell"))
    cell = Window.partitionBy(*CELL)
    ranked = depths.join(cells, "object_id").select(
        *CELL, "n", "depth", F.row_number().over(cell.orderBy("depth")).alias("rank"), F.count(F.lit(1)).over(cell).alias("of")
    )
    middle = F.col("rank").isin(F.floor((F.col("of") + 1) / 2), F.floor(F.col("of") / 2) + 1)
    return ranked.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("n").alias("n_measurements"), F.avg(F.when(middle, F.col("depth"))).alias("median_depth")
    )


def survey_depth_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depth_map(object_depths(visit_rows(spark, tables_dir)), current_objects(read_lines(spark, tables_dir, "object")))


# Reference SQL (DuckDB, tables as views under their own names).

SURVEY_DEPTH_MAP_SQL = f"""
WITH {visit_rows_cte()}, {current_objects_cte()},
d AS (SELECT object_id, band, count(*) AS n,
             31.4 - 2.5 * log10(5 / sqrt(sum(1 / (psf_flux_err * 10 ^ ((31.4 - zero_point) / 2.5)) ^ 2))) AS depth
      FROM vrows WHERE band IS NOT NULL AND psf_flux_err > 0 GROUP BY ALL)
SELECT CAST(floor(((ra % 360) + 360) % 360) AS INTEGER) AS ra_cell, CAST(floor(decl) AS INTEGER) AS decl_cell, band,
       count(*) AS n_objects, sum(n) AS n_measurements, median(depth) AS median_depth
FROM d JOIN cur USING (object_id) GROUP BY 1, 2, 3"""
