"""The current catalog and its measurements split into sky chunks with shared borders.

Chunks are one-degree cells. An object lives in its own cell and is copied into every other one
that it nearly touches, so a job on one chunk sees all neighbours of the objects that live there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sky import ARCSEC_PER_DEG, wrap_ra
from starloom.plans.catalog import current_objects
from starloom.plans.measurements import MEASUREMENT_KEY, measurements
from starloom.plans.sky import LINK_RADIUS_ARCSEC
from starloom.plans.sql_rules import current_objects_cte, measurements_cte
from starloom.session import materialize, scratch_path
from starloom.sources.tables import read_lines

CELL = ["ra_cell", "decl_cell"]


def with_own_cell(objects: DataFrame) -> DataFrame:
    return objects.withColumns({"ra_cell": F.floor(wrap_ra(F.col("ra"))).cast("int"), "decl_cell": F.floor("decl").cast("int")})


def with_all_cells(objects: DataFrame, border_arcsec: float = LINK_RADIUS_ARCSEC) -> DataFrame:
    """Each object once per cell that it is in or at most `border_arcsec` away from, with is_border for copies.

    Right ascension is measured along the object's own parallel; next to a pole that is all of it."""
    margin, decl, ra = F.lit(border_arcsec / ARCSEC_PER_DEG), F.col("decl"), wrap_ra(F.col("ra"))
    reach = F.least(margin / F.greatest(F.cos(F.radians(decl)), F.lit(1e-12)), F.lit(179.0))
    # A cell reaches from its number up to the next one.
    rows = F.sequence(F.greatest(F.ceil(decl - margin) - 1, F.lit(-90)), F.floor(decl + margin))
    columns = F.array_distinct(F.transform(F.sequence(F.ceil(ra - reach) - 1, F.floor(ra + reach)), lambda c: F.pmod(c, F.lit(360))))
    cells = F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: F.struct(c.cast("int").alias("ra"), r.cast("int").alias("decl")))))
    own = with_own_cell(objects).withColumnsRenamed({"ra_cell": "own_ra", "decl_cell": "own_decl"}).withColumn("cell", F.explode(cells))
    placed = own.withColumns({"ra_cell": F.col("cell.ra"), "decl_cell": F.col("cell.decl")})
    is_border = (F.col("ra_cell") != F.col("own_ra")) | (F.col("decl_cell") != F.col("own_decl"))
    return placed.withColumn("is_border", is_border).drop("cell", "own_ra", "own_decl")


def write_chunks(objects: DataFrame, meas: DataFrame, out: str) -> None:
    """Write `out`/measurements and `out`/objects, split into folders by cell.

    Measurements go to their object's own cell, those without a current object nowhere. Cells
    are dealt to tasks by size, so a crowded one is written by several."""
    spark = objects.sparkSession
    objects = materialize(objects, "chunk-objects")
    cells = with_own_cell(objects).select("object_id", *CELL)
    placed = meas.select(*MEASUREMENT_KEY).join(cells, "object_id").hint("rebalance", *CELL)
    placed.write.partitionBy(*CELL).parquet(f"{out}/measurements")
    stored = spark.read.schema(placed.schema).parquet(f"{out}/measurements")
    counts = stored.groupBy("object_id").agg(F.count(F.lit(1)).alias("n"))
    own = F.when(~F.col("is_border"), F.col("n"))
    copies = with_all_cells(objects).join(counts, "object_id", "left").withColumn("n_measurements", F.coalesce(own, F.lit(0))).drop("n")
    copies.hint("rebalance", *CELL).write.partitionBy(*CELL).parquet(f"{out}/objects")


def sky_chunk_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the chunks hold: one row per cell and object stored there."""
    out = scratch_path(spark, "sky-chunks")
    objects = current_objects(read_lines(spark, tables_dir, "object"))
    write_chunks(objects, measurements(read_lines(spark, tables_dir, "forced_source")), out)
    fields = "object_id long, is_border boolean, n_measurements long, ra_cell int, decl_cell int"
    return spark.read.schema(fields).parquet(f"{out}/objects").select(*CELL, "object_id", "is_border", "n_measurements")


SKY_CHUNK_TABLES_SQL = f"""
WITH {current_objects_cte()}, {measurements_cte()},
c AS (SELECT object_id, decl, ((ra % 360) + 360) % 360 AS ra, 10 / 3600.0 AS m FROM cur),
n AS (SELECT object_id, count(*) AS n FROM meas GROUP BY object_id),
cells AS (
  SELECT object_id, a AS ra_cell, d AS decl_cell, floor(ra) <> a OR floor(decl) <> d AS is_border
  FROM c, range(360) r(a), range(-90, 91) s(d)
  WHERE decl >= d - m AND decl - d - 1 <= m AND (floor(decl) = d OR d < 90) AND (d = floor(decl) OR decl < d OR decl >= d + 1)
    AND least((a - ra + 720) % 360, CASE WHEN ra >= a AND ra < a + 1 THEN 0 ELSE (ra - a - 1 + 720) % 360 END) <= m / cos(radians(decl)))
SELECT CAST(ra_cell AS INTEGER) AS ra_cell, CAST(decl_cell AS INTEGER) AS decl_cell, object_id, is_border,
       CASE WHEN is_border THEN 0 ELSE coalesce(n, 0) END AS n_measurements
FROM cells LEFT JOIN n USING (object_id)"""
