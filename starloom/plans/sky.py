"""Positional queries on the current object catalog: cone search, density map,
cross-match between the two exports, close pairs and friends-of-friends groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sky import ARCSEC_PER_DEG, separation_deg, wrap_ra
from starloom.operators.components import connected_components
from starloom.operators.spatial import pairs_within
from starloom.plans.catalog import current_objects, wide_objects
from starloom.plans.sql_rules import current_objects_cte, wide_table_cte
from starloom.sources.tables import read_lines

# Default cone: centre (deg) and radius (deg).
CONE_RA, CONE_DECL, CONE_RADIUS = 37.25, -12.5, 0.5
MATCH_RADIUS_ARCSEC = 1.0
LINK_RADIUS_ARCSEC = 10.0


def cone(objects: DataFrame, ra: float = CONE_RA, decl: float = CONE_DECL, radius: float = CONE_RADIUS) -> DataFrame:
    """Objects within `radius` degrees of (ra, decl); a declination band prefilter skips
    the trigonometry for most rows."""
    band = (F.col("decl") >= F.lit(decl - radius)) & (F.col("decl") <= F.lit(decl + radius))
    sep = separation_deg(wrap_ra(F.col("ra")), F.col("decl"), F.lit(ra % 360.0), F.lit(decl))
    return (
        objects.where(band)
        .select("object_id", "ra", "decl", sep.alias("sep_deg"))
        .where(F.col("sep_deg") <= F.lit(radius))
    )


def density(objects: DataFrame) -> DataFrame:
    return objects.groupBy(
        F.floor(wrap_ra(F.col("ra"))).cast("int").alias("ra_cell"), F.floor(F.col("decl")).cast("int").alias("decl_cell")
    ).agg(F.count(F.lit(1)).alias("n_objects"))


def crossmatch(left: DataFrame, right: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC) -> DataFrame:
    """Nearest right object within the radius for each left object (ties to the smaller id)."""
    pairs = pairs_within(
        left.where(F.col("ra_ps").isNotNull() & F.col("decl_ps").isNotNull()),
        right,
        radius_arcsec / ARCSEC_PER_DEG,
        probe_cols=("object_id", "ra_ps", "decl_ps"),
        ref_cols=("object_id", "ra", "decl"),
    )
    best = pairs.groupBy("probe_id").agg(F.min(F.struct("sep_deg", "ref_id")).alias("_b"))
    return best.select(
        F.col("probe_id").alias("object_id"),
        F.col("_b")["ref_id"].alias("match_id"),
        (F.col("_b")["sep_deg"] * F.lit(ARCSEC_PER_DEG)).alias("sep_arcsec"),
    )


def close_pairs(objects: DataFrame, radius_arcsec: float = LINK_RADIUS_ARCSEC) -> DataFrame:
    pairs = pairs_within(objects, objects, radius_arcsec / ARCSEC_PER_DEG, ("object_id", "ra", "decl"), ("object_id", "ra", "decl"))
    return pairs.where(F.col("probe_id") < F.col("ref_id")).select(
        F.col("probe_id").alias("object_id_a"), F.col("ref_id").alias("object_id_b"),
        (F.col("sep_deg") * F.lit(ARCSEC_PER_DEG)).alias("sep_arcsec"),
    )


def fof_groups(objects: DataFrame, radius_arcsec: float = LINK_RADIUS_ARCSEC) -> DataFrame:
    """Friends-of-friends groups: connected components of the close-pair links; isolated
    objects have no link and give no row. group_id is the smallest id of the group."""
    links = close_pairs(objects, radius_arcsec)
    labels = connected_components(links, "object_id_a", "object_id_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("object_id"), F.col("label").alias("group_id"), "group_size"
    )


# Queries over a release folder.


def _current(spark, tables_dir):
    return current_objects(read_lines(spark, tables_dir, "object"))


def cone_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cone(_current(spark, tables_dir))


def sky_density_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density(_current(spark, tables_dir))


def crossmatch_wide_to_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crossmatch(wide_objects(read_lines(spark, tables_dir, "object_wide")), _current(spark, tables_dir))


def neighbor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_pairs(_current(spark, tables_dir))


def friends_of_friends_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fof_groups(_current(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their own names). Pair searches are
# brute force here: every pair is compared, which is fine for checking small tables.

_SEP = """degrees(2 * asin(sqrt(sin(radians({d2} - {d1}) / 2) ^ 2
         + cos(radians({d1})) * cos(radians({d2})) * sin(radians({a2} - {a1}) / 2) ^ 2)))"""

CONE_SEARCH_SQL = f"""
WITH {current_objects_cte()}
SELECT object_id, ra, decl, {_SEP.format(a1='ra', d1='decl', a2='37.25', d2='-12.5')} AS sep_deg
FROM cur WHERE {_SEP.format(a1='ra', d1='decl', a2='37.25', d2='-12.5')} <= 0.5"""

SKY_DENSITY_MAP_SQL = f"""
WITH {current_objects_cte()}
SELECT CAST(floor(((ra % 360) + 360) % 360) AS INTEGER) AS ra_cell, CAST(floor(decl) AS INTEGER) AS decl_cell,
       count(*) AS n_objects
FROM cur GROUP BY 1, 2"""

NEIGHBOR_PAIRS_SQL = f"""
WITH {current_objects_cte()},
p AS (SELECT a.object_id AS object_id_a, b.object_id AS object_id_b,
             {_SEP.format(a1='a.ra', d1='a.decl', a2='b.ra', d2='b.decl')} * 3600 AS sep_arcsec
      FROM cur a JOIN cur b ON a.object_id < b.object_id AND abs(a.decl - b.decl) <= 10 / 3600.0)
SELECT * FROM p WHERE sep_arcsec <= 10"""

CROSSMATCH_WIDE_TO_OBJECTS_SQL = f"""
WITH {current_objects_cte()}, {wide_table_cte()},
p AS (SELECT w.object_id, c.object_id AS match_id,
             {_SEP.format(a1='w.ra_ps', d1='w.decl_ps', a2='c.ra', d2='c.decl')} * 3600 AS sep_arcsec
      FROM wide_obj w JOIN cur c ON abs(w.decl_ps - c.decl) <= 1 / 3600.0
      WHERE w.ra_ps IS NOT NULL AND w.decl_ps IS NOT NULL)
SELECT object_id, arg_min(match_id, (sep_arcsec, match_id)) AS match_id, min(sep_arcsec) AS sep_arcsec
FROM p WHERE sep_arcsec <= 1 GROUP BY object_id"""

FRIENDS_OF_FRIENDS_GROUPS_SQL = f"""
WITH RECURSIVE {current_objects_cte()},
p AS (SELECT a.object_id AS a, b.object_id AS b
      FROM cur a JOIN cur b ON a.object_id < b.object_id AND abs(a.decl - b.decl) <= 10 / 3600.0
      WHERE {_SEP.format(a1='a.ra', d1='a.decl', a2='b.ra', d2='b.decl')} * 3600 <= 10),
e AS (SELECT a, b FROM p UNION ALL SELECT b, a FROM p),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
g AS (SELECT a AS object_id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT object_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""
