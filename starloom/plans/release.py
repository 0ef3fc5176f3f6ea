"""Published tables of a release: the object table, joined from all catalogs, and the source table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import keep_rejected, keep_valid
from starloom.operators.validity import SOURCE_KEY, typed_source_lines
from starloom.plans.catalog import current_objects, wide_objects
from starloom.plans.measurements import measurements, with_visits
from starloom.plans.photometry import STATS_CTE, band_stats
from starloom.plans.sql_rules import as_finite, as_int, current_objects_cte, is_finite_decimal, is_int, visit_rows_cte, wide_table_cte
from starloom.session import materialize, scratch_path
from starloom.sinks.text import write_set_aside, write_table
from starloom.sources.tables import read_lines, read_table

BANDS = "ugrizy"


def usual_class(truth: DataFrame) -> DataFrame:
    """(object_id, spec_class): each object's most frequent class, ties to the first in alphabetical order."""
    counts = truth.groupBy("object_id", F.upper(F.trim("spec_class")).alias("spec_class")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("n"), "spec_class"))["spec_class"]
    return counts.where("object_id is not null and spec_class is not null").groupBy("object_id").agg(first.alias("spec_class"))


def band_fluxes(rows: DataFrame) -> DataFrame:
    """(object_id, u_flux, ... y_flux): weighted mean flux of each object in each band."""
    each = [F.max(F.when(F.col("band") == b, F.col("wmean_flux"))).alias(f"{b}_flux") for b in BANDS]
    return band_stats(rows).groupBy("object_id").agg(*each)


def write_bucketed(df: DataFrame, name: str, buckets: int, key: str = "object_id") -> str:
    """Write `df` under the shared checkpoint folder, dealt into `buckets` by `key` and sorted; returns its name in the catalog.

    Tables dealt into equally many buckets join on the key as they lie."""
    table = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", scratch_path(df.sparkSession, name)).saveAsTable(table)
    return table


def all_objects(narrow: DataFrame, wide: DataFrame) -> DataFrame:
    """Objects of either catalog: positions from the narrow one where it has the object, morphology from the wide one."""
    both = narrow.select("object_id", "ra", "decl", F.lit(True).alias("narrow")).join(wide.select("object_id", "ra_ps", "decl_ps", "extendedness"), "object_id", "full")
    place = [F.when(F.col("narrow"), F.col(c)).otherwise(F.col(f"{c}_ps")).alias(c) for c in ("ra", "decl")]
    return both.select("object_id", *place, "extendedness")


def release_objects(parts: dict[str, DataFrame]) -> DataFrame:
    """One row per object, with position, morphology, class, measurements and fluxes.

    `parts` are objects, classes, counts and fluxes, each with one row per object."""
    found = parts["objects"]
    for name in ("classes", "counts", "fluxes"):
        found = found.join(parts[name], "object_id", "left")
    count = F.coalesce("n_measurements", F.lit(0)).alias("n_measurements")
    return found.select("object_id", "ra", "decl", "extendedness", "spec_class", count, *(f"{b}_flux" for b in BANDS))


def write_release_objects(
    narrow: DataFrame, wide: DataFrame, meas: DataFrame, ccd_visit: DataFrame, truth: DataFrame, out: str, buckets: int | None = None
) -> None:
    """Write the published object table to `out`.

    Every part is written once, dealt by object, so that the joins read matching buckets side by
    side without a shuffle."""
    spark = narrow.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    meas = materialize(meas, "release-measurements")
    parts = {
        "objects": all_objects(narrow, wide),
        "counts": meas.groupBy("object_id").agg(F.count(F.lit(1)).alias("n_measurements")),
        "fluxes": band_fluxes(with_visits(meas, ccd_visit)),
        "classes": usual_class(truth),
    }
    tables = {name: write_bucketed(part, f"release_{name}", buckets) for name, part in parts.items()}
    write_table(release_objects({name: spark.table(table) for name, table in tables.items()}), out)
    for table in tables.values():  # the catalog's entries, made above
        spark.sql(f"DROP TABLE {table}")


def release_object_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published object table, as written."""
    out = f"{scratch_path(spark, 'release')}/objects"
    write_release_objects(
        current_objects(read_lines(spark, tables_dir, "object")), wide_objects(read_lines(spark, tables_dir, "object_wide")),
        measurements(read_lines(spark, tables_dir, "forced_source")), read_table(spark, tables_dir, "ccd_visit"),
        read_table(spark, tables_dir, "object_truth"), out,
    )
    return spark.read.parquet(out)


def sources(lines: DataFrame) -> DataFrame:
    """Distinct sources, each with the earliest landing of its lines."""
    valid = keep_valid(typed_source_lines(lines), [*SOURCE_KEY, "modified_at"])
    return valid.groupBy(*SOURCE_KEY).agg(F.min("modified_at").alias("landed_at"))


def source_tables_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed source table, as written; rejected lines are set aside beside it."""
    lines, out = read_lines(spark, tables_dir, "source_table"), scratch_path(spark, "sources")
    write_table(sources(lines), f"{out}/table")
    write_set_aside(keep_rejected(typed_source_lines(lines)), f"{out}/rejected")
    return spark.read.parquet(f"{out}/table")


# Reference SQL (DuckDB, tables as views under their own names).

RELEASE_OBJECT_TABLE_SQL = f"""
WITH {current_objects_cte()}, {wide_table_cte()}, {visit_rows_cte()}, {STATS_CTE},
k AS (SELECT object_id, upper(trim(spec_class)) AS spec_class, count(*) AS n FROM object_truth GROUP BY ALL),
t AS (SELECT object_id, arg_min(spec_class, (-n, spec_class)) AS spec_class FROM k GROUP BY object_id),
c AS (SELECT object_id, count(*) AS n FROM meas GROUP BY object_id),
f AS (SELECT object_id, {', '.join(f"max(wmean_flux) FILTER (band = '{b}') AS {b}_flux" for b in BANDS)} FROM stats GROUP BY object_id)
SELECT object_id, CASE WHEN cur.ra IS NOT NULL THEN cur.ra ELSE ra_ps END AS ra,
       CASE WHEN cur.ra IS NOT NULL THEN cur.decl ELSE decl_ps END AS decl, w.extendedness, spec_class,
       coalesce(c.n, 0) AS n_measurements, {', '.join(f'{b}_flux' for b in BANDS)}
FROM cur FULL JOIN wide_obj w USING (object_id) LEFT JOIN t USING (object_id) LEFT JOIN c USING (object_id) LEFT JOIN f USING (object_id)"""

SOURCE_TABLES_TO_TABLE_SQL = f"""
WITH s AS (SELECT *, string_split(line, ',') AS f FROM source_table_lines)
SELECT {as_int('f[1]')} AS source_id, {as_int('f[2]')} AS adu_counts, {as_int('f[3]')} AS ccd_visit_id,
       {as_finite('f[4]')} AS x, {as_finite('f[5]')} AS y, min(modified_at) AS landed_at
FROM s WHERE len(f) >= 5 AND {is_int('f[1]')} AND {is_int('f[2]')} AND {is_int('f[3]')}
         AND {is_finite_decimal('f[4]')} AND {is_finite_decimal('f[5]')}
GROUP BY ALL"""
