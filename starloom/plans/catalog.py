"""Object catalogs: the typed wide catalog, the merged narrow object export and the
catalog-level summaries built on them.

Both catalogs keep one row per object chosen latest-wins (latest landing time, then
larger path, then larger line number), computed as a single partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.fields import as_finite_double, field, is_special_text, split_line
from starloom.functions.photometry import colour, magnitude
from starloom.functions.sky import separation_arcsec
from starloom.operators.latest import latest_per_key
from starloom.operators.validity import WIDE_FIELDS, WIDE_TYPED_FIELDS, object_position_lines, wide_table_lines
from starloom.plans.sql_rules import DEC_RE, SPECIAL_RE, current_objects_cte, object_versions_cte, wide_table_cte
from starloom.sources.tables import read_lines
from starloom.operators.rows import keep_valid

WIDE_COLUMNS = ["object_id", *WIDE_TYPED_FIELDS]
BANDS = ["u", "g", "r", "i", "z", "y"]
CURRENT_COLUMNS = ["object_id", "ra", "decl", "parent_id", "extendedness", "source_path", "n_versions"]
LATEST_ORDER = ["modified_at", "path", "line_no"]


def wide_objects(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed wide catalog, one row per object from its latest valid line.

    With keep_text the raw text of field 55 rides along as `ue1_sg_text`."""
    typed = wide_table_lines(lines)
    payload = list(WIDE_TYPED_FIELDS)
    if keep_text:
        typed = typed.withColumn("ue1_sg_text", field(split_line("line", ",", WIDE_FIELDS + 1), 55))
        payload.append("ue1_sg_text")
    parsed = keep_valid(typed, ["object_id", *LATEST_ORDER, *payload])
    latest = latest_per_key(parsed, ["object_id"], LATEST_ORDER, payload)
    return latest.select("object_id", *payload)


def current_objects(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Merged object export: per object the latest valid delivery, with its number of valid lines."""
    payload = ["ra", "decl", "parent_id", "extendedness"] + (["ra_text", "decl_text"] if keep_text else [])
    parsed = keep_valid(object_position_lines(lines), ["object_id", *LATEST_ORDER, *payload])
    latest = latest_per_key(parsed, ["object_id"], LATEST_ORDER, payload, count_as="n_versions")
    extra = ["ra_text", "decl_text"] if keep_text else []
    return latest.select(*CURRENT_COLUMNS[:5], F.col("path").alias("source_path"), "n_versions", *extra)


def revised_positions(lines: DataFrame) -> DataFrame:
    """Objects whose first delivered position differs from the current one, and by how much.

    First and latest versions come from one aggregation (min and max of the same ordering
    struct), so the export is scanned and shuffled once."""
    parsed = keep_valid(object_position_lines(lines), ["object_id", *LATEST_ORDER, "ra", "decl"])
    version = F.struct(*LATEST_ORDER, "ra", "decl")
    both = parsed.groupBy("object_id").agg(F.min(version).alias("_f"), F.max(version).alias("_l")).select(
        "object_id",
        F.col("_f")["ra"].alias("first_ra"), F.col("_f")["decl"].alias("first_decl"),
        F.col("_l")["ra"].alias("last_ra"), F.col("_l")["decl"].alias("last_decl"),
    )
    moved = (F.col("first_ra") != F.col("last_ra")) | (F.col("first_decl") != F.col("last_decl"))
    return both.where(moved).select(
        "object_id", "first_ra", "first_decl", "last_ra", "last_decl",
        separation_arcsec(F.col("first_ra"), F.col("first_decl"), F.col("last_ra"), F.col("last_decl")).alias("shift_arcsec"),
    )


def morphology(extendedness: F.Column) -> F.Column:
    return F.when(extendedness.isNull(), F.lit("unknown")).when(extendedness < 0.5, F.lit("point")).otherwise(F.lit("extended"))


def morphology_counts(objects: DataFrame) -> DataFrame:
    return (
        objects.withColumn("morphology", morphology(F.col("extendedness")))
        .groupBy("morphology")
        .agg(F.count(F.lit(1)).alias("n_objects"), F.avg(F.abs("ue1_sg")).alias("mean_abs_e1"))
    )


def ellipticity_bins(objects_with_text: DataFrame) -> DataFrame:
    """Histogram of ue1_sg in bins of 0.01, the bin computed exactly on the decimal text."""
    exact = F.trim(F.col("ue1_sg_text")).try_cast("decimal(34,22)")  # the product with 100 stays exact
    return (
        objects_with_text.where(F.col("ue1_sg").isNotNull())
        .withColumn("bin", F.floor(exact * F.lit(100)).cast("int"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n_objects"))
        .select("bin", (F.col("bin") / F.lit(100.0)).alias("bin_low"), "n_objects")
    )


def brightest(objects: DataFrame, n: int = 100) -> DataFrame:
    """Top n objects by r-band PSF flux (ties to the smaller id), ranked from 1.

    The top-n is taken per task and merged, so only n rows per task move; ranking the
    final n rows needs no partitioning."""
    top = objects.where(F.col("r_flux_ps").isNotNull()).select("object_id", "r_flux_ps")
    top = top.orderBy(F.col("r_flux_ps").desc(), F.col("object_id").asc()).limit(n)
    order = Window.orderBy(F.col("r_flux_ps").desc(), F.col("object_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "object_id", "r_flux_ps",
        magnitude(F.col("r_flux_ps")).alias("r_mag"),
    )


def colours(objects: DataFrame) -> DataFrame:
    pairs = list(zip(BANDS[:-2], BANDS[1:-1]))
    return objects.select(
        "object_id", *[colour(F.col(f"{a}_flux_ps"), F.col(f"{b}_flux_ps")).alias(f"{a}_{b}") for a, b in pairs]
    )


def families(objects: DataFrame) -> DataFrame:
    """Per parent id: children naming it and whether the parent is itself an object.

    Each object contributes its own id and its parent id to one grouping, so the catalog
    is aggregated once instead of being joined with itself."""
    roles = F.array(
        F.struct(F.col("parent_object_id").alias("id"), F.lit(1).alias("child"), F.lit(False).alias("is_object")),
        F.struct(F.col("object_id").alias("id"), F.lit(0).alias("child"), F.lit(True).alias("is_object")),
    )
    per_id = objects.select(F.inline(roles)).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.sum("child").cast("bigint").alias("n_children"), F.max("is_object").alias("parent_in_catalog")
    )
    return per_id.where(F.col("n_children") > 0).select(
        F.col("id").alias("parent_object_id"), "n_children", "parent_in_catalog"
    )


def field_profile(lines: DataFrame, width: int = WIDE_FIELDS) -> DataFrame:
    """Per position 1..width over non-empty lines: presence, emptiness, numeric and special
    shares and the finite numeric range. Positions are exploded in the scan stage and
    aggregated partially, so only `width` small rows per task are shuffled."""
    cells = lines.where(F.col("line") != F.lit("")).select(
        F.posexplode(F.slice(split_line("line", ","), 1, width)).alias("pos", "text")
    )
    finite = as_finite_double(F.col("text"))
    cells = cells.select((F.col("pos") + 1).cast("int").alias("position"), "text", finite.alias("v"))
    found = cells.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("text") == F.lit("")).alias("n_empty"),
        F.count_if(F.col("v").isNotNull()).alias("n_numeric"),
        F.count_if(is_special_text(F.col("text"))).alias("n_special"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    places = lines.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("position"))
    return places.join(found, "position", "left").fillna(0, ["n_present", "n_empty", "n_numeric", "n_special"])


def object_records(current_with_text: DataFrame) -> DataFrame:
    """Narrow export layout: plain decimal id, then fields 2 and 3 of the winning line as text."""
    return current_with_text.select(
        "object_id", F.concat_ws(";", F.col("object_id").cast("string"), F.col("ra_text"), F.col("decl_text")).alias("record")
    )


def id_reconciliation(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Ids present in exactly one of the two catalogs (one row per object on each side)."""
    w = wide.select("object_id", F.lit(True).alias("in_wide"))
    n = narrow.select("object_id", F.lit(True).alias("in_narrow"))
    both = w.join(n, "object_id", "full")
    return both.where(F.col("in_wide").isNull() | F.col("in_narrow").isNull()).select(
        "object_id",
        F.coalesce(F.col("in_wide"), F.lit(False)).alias("in_wide"),
        F.coalesce(F.col("in_narrow"), F.lit(False)).alias("in_narrow"),
    )


# Queries over a release folder.


def wide_catalog_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_objects(read_lines(spark, tables_dir, "object_wide"))


def object_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_objects(read_lines(spark, tables_dir, "object"))


def catalog_id_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_reconciliation(
        wide_objects(read_lines(spark, tables_dir, "object_wide")), current_objects(read_lines(spark, tables_dir, "object"))
    )


def current_objects_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return object_records(current_objects(read_lines(spark, tables_dir, "object"), keep_text=True))


def position_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revised_positions(read_lines(spark, tables_dir, "object"))


def extendedness_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return morphology_counts(wide_objects(read_lines(spark, tables_dir, "object_wide")))


def ellipticity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ellipticity_bins(wide_objects(read_lines(spark, tables_dir, "object_wide"), keep_text=True))


def brightest_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brightest(wide_objects(read_lines(spark, tables_dir, "object_wide")))


def color_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colours(wide_objects(read_lines(spark, tables_dir, "object_wide")))


def deblend_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return families(wide_objects(read_lines(spark, tables_dir, "object_wide")))


def wide_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_profile(read_lines(spark, tables_dir, "object_wide"))




# Reference SQL (DuckDB, tables as views under their own names).

WIDE_CATALOG_TO_TABLE_SQL = f"""
WITH {wide_table_cte()}
SELECT object_id, parent_object_id, ra_ps, decl_ps, extendedness, u_flux_ps, g_flux_ps, r_flux_ps,
       i_flux_ps, z_flux_ps, y_flux_ps, ue1_sg FROM wide_obj"""

OBJECT_CATALOG_UPSERT_SQL = f"""
WITH {current_objects_cte()}
SELECT object_id, ra, decl, parent_id, extendedness, source_path, n_versions FROM cur"""

CATALOG_ID_RECONCILIATION_SQL = f"""
WITH {wide_table_cte()}, {current_objects_cte()}
SELECT coalesce(w.object_id, c.object_id) AS object_id, w.object_id IS NOT NULL AS in_wide,
       c.object_id IS NOT NULL AS in_narrow
FROM wide_obj w FULL JOIN cur c ON w.object_id = c.object_id
WHERE w.object_id IS NULL OR c.object_id IS NULL"""

CURRENT_OBJECTS_TEXT_EXPORT_SQL = f"""
WITH {current_objects_cte()}
SELECT object_id, CAST(object_id AS VARCHAR) || ';' || ra_text || ';' || decl_text AS record FROM cur"""

POSITION_REVISIONS_SQL = f"""
WITH {object_versions_cte()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at, path, line_no) AS r_first,
            row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, path DESC, line_no DESC) AS r_last
  FROM obj_v),
fl AS (
  SELECT f.object_id, f.ra AS first_ra, f.decl AS first_decl, l.ra AS last_ra, l.decl AS last_decl
  FROM (SELECT * FROM ranked WHERE r_first = 1) f JOIN (SELECT * FROM ranked WHERE r_last = 1) l USING (object_id))
SELECT object_id, first_ra, first_decl, last_ra, last_decl,
       degrees(2 * asin(sqrt(sin(radians(last_decl - first_decl) / 2) ^ 2
         + cos(radians(first_decl)) * cos(radians(last_decl)) * sin(radians(last_ra - first_ra) / 2) ^ 2))) * 3600
         AS shift_arcsec
FROM fl WHERE first_ra <> last_ra OR first_decl <> last_decl"""

_MORPH = "CASE WHEN extendedness IS NULL THEN 'unknown' WHEN extendedness < 0.5 THEN 'point' ELSE 'extended' END"

EXTENDEDNESS_COUNTS_SQL = f"""
WITH {wide_table_cte()}
SELECT {_MORPH} AS morphology, count(*) AS n_objects, avg(abs(ue1_sg)) AS mean_abs_e1
FROM wide_obj GROUP BY 1"""

ELLIPTICITY_HISTOGRAM_SQL = f"""
WITH {wide_table_cte()}
SELECT CAST(floor(CAST(trim(ue1_sg_text) AS DECIMAL(38,18)) * 100) AS INTEGER) AS bin,
       CAST(floor(CAST(trim(ue1_sg_text) AS DECIMAL(38,18)) * 100) AS INTEGER) / 100.0 AS bin_low, count(*) AS n_objects
FROM wide_obj WHERE ue1_sg IS NOT NULL GROUP BY 1, 2"""

BRIGHTEST_OBJECTS_SQL = f"""
WITH {wide_table_cte()}
SELECT CAST(row_number() OVER (ORDER BY r_flux_ps DESC, object_id) AS INTEGER) AS rank, object_id, r_flux_ps,
       CASE WHEN r_flux_ps > 0 THEN 31.4 - 2.5 * log10(r_flux_ps) END AS r_mag
FROM wide_obj WHERE r_flux_ps IS NOT NULL ORDER BY r_flux_ps DESC, object_id LIMIT 100"""

_COLOUR = "CASE WHEN {a} > 0 AND {b} > 0 THEN -2.5 * log10({a} / {b}) END"

COLOR_INDICES_SQL = f"""
WITH {wide_table_cte()}
SELECT object_id,
       {_COLOUR.format(a='u_flux_ps', b='g_flux_ps')} AS u_g, {_COLOUR.format(a='g_flux_ps', b='r_flux_ps')} AS g_r,
       {_COLOUR.format(a='r_flux_ps', b='i_flux_ps')} AS r_i, {_COLOUR.format(a='i_flux_ps', b='z_flux_ps')} AS i_z
FROM wide_obj"""

DEBLEND_FAMILIES_SQL = f"""
WITH {wide_table_cte()}
SELECT parent_object_id, count(*) AS n_children,
       parent_object_id IN (SELECT object_id FROM wide_obj) AS parent_in_catalog
FROM wide_obj WHERE parent_object_id IS NOT NULL GROUP BY parent_object_id"""

WIDE_FIELD_PROFILE_SQL = f"""
WITH cells AS (
  SELECT CAST(pos AS INTEGER) AS position, f[pos] AS text
  FROM (SELECT string_split(line, ',') AS f FROM object_wide_lines WHERE line <> ''),
       LATERAL (SELECT unnest(range(1, least(len(f), 56) + 1)) AS pos)),
typed AS (
  SELECT position, text,
         CASE WHEN regexp_full_match(text, {DEC_RE}) AND isfinite(try_cast(trim(text) AS DOUBLE))
              THEN try_cast(trim(text) AS DOUBLE) END AS v
  FROM cells)
SELECT position, count(*) AS n_present, count(*) FILTER (text = '') AS n_empty, count(v) AS n_numeric,
       count(*) FILTER (regexp_full_match(text, {SPECIAL_RE})) AS n_special, min(v) AS min_value, max(v) AS max_value
FROM typed GROUP BY position"""
