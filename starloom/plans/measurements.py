"""Forced photometry as typed measurements, and the joins of measurements with the CCD
visits and the object catalog.

A measurement is a distinct (object_id, ccd_visit_id, psf_flux, psf_flux_err, flags);
repeated lines and re-delivered files collapse into it, keeping the earliest landing.
Measurements are heavily skewed towards one bright object, so per-object work is
pre-aggregated before any shuffle keyed by object, and adaptive execution splits the hot
keys of row-level joins. The CCD-visit table is small and bounded (one row per detector
exposure), and Catalyst broadcasts it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.fields import as_long, field, split_line
from starloom.functions.photometry import night_of, normal_band
from starloom.operators.validity import forced_measurement_lines, ue1_passes, wide_selection_lines
from starloom.plans.catalog import current_objects
from starloom.plans.sql_rules import as_int, current_objects_cte, measurements_cte, visit_rows_cte, wide_selection_cte
from starloom.sinks.text import write_lines, write_set_aside
from starloom.sources.tables import read_landed_files, read_lines, read_table
from starloom.operators.rows import keep_rejected, keep_rows, keep_valid

MEASUREMENT_KEY = ["object_id", "ccd_visit_id", "psf_flux", "psf_flux_err", "flags"]
VISIT_COLUMNS = ["band", "obs_start", "seeing", "zero_point"]
SHARES = 16
# Java's scientific rendering of a double: sign, integer digit(s), fraction, exponent.
SCIENTIFIC = r"^(-?)(\d+)\.?(\d*)E(-?\d+)$"


def measurements(forced_lines: DataFrame) -> DataFrame:
    """Distinct valid measurements with landed_at = earliest landing among their lines."""
    return (
        keep_valid(forced_measurement_lines(forced_lines), [*MEASUREMENT_KEY, "modified_at"])
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.min("modified_at").alias("landed_at"))
    )


def visits(ccd_visit: DataFrame) -> DataFrame:
    """CCD visits with the band lower-cased and trimmed (NULL stays NULL)."""
    return ccd_visit.withColumn("band", normal_band(F.col("band")))


def with_visits(meas: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    """Measurements of known CCD visits with band, observation time, seeing and zero point."""
    v = visits(ccd_visit).select("ccd_visit_id", *VISIT_COLUMNS)
    return meas.join(v, "ccd_visit_id").select(
        "object_id", "ccd_visit_id", "band", "obs_start", "seeing", "zero_point", "psf_flux", "psf_flux_err", "flags"
    )


def forced_with_current_objects(forced_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Forced lines whose field 1 is an integer, matched by number to the current catalog.

    One bright object can hold a large share of the lines. Its lines are dealt into SHARES shares,
    each of which meets a copy of the object's position, so that no task sorts them all."""
    parts = split_line("line", ";", 4)
    used = forced_lines.select("path", "line_no", parts.alias("p")).where(F.size("p") >= 3)
    used = used.select("path", "line_no", as_long(field(F.col("p"), 1)).alias("object_id"), field(F.col("p"), 3).alias("psf_flux"))
    used = used.where(F.col("object_id").isNotNull())
    share = F.pmod(F.xxhash64("path", "line_no", "psf_flux"), F.lit(SHARES)).cast("int")
    pos = objects.select("object_id", "ra", "decl", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    return used.withColumn("share", share).join(pos, ["object_id", "share"]).select(
        "path", "line_no", "object_id", "psf_flux", "ra", "decl"
    )


def missing_objects(meas: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object id absent from the catalog: its measurements and distinct visits.

    Measurements are first reduced to (object, visit) counts, so the anti-join and the
    final grouping see at most one row per object and visit."""
    per_visit = meas.groupBy("object_id", "ccd_visit_id").agg(F.count(F.lit(1)).alias("n"))
    orphan = per_visit.join(objects.select("object_id"), "object_id", "left_anti")
    return orphan.groupBy("object_id").agg(
        F.sum("n").cast("bigint").alias("n_measurements"), F.count(F.lit(1)).alias("n_visits")
    )


def objects_without(meas: DataFrame, objects: DataFrame) -> DataFrame:
    measured = meas.select("object_id").distinct()
    return objects.join(measured, "object_id", "left_anti").select("object_id", "ra", "decl")


def per_object_counts(meas: DataFrame, objects: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    """Per current object: measurements, distinct visits and distinct known bands (zeros included)."""
    bands = visits(ccd_visit).select("ccd_visit_id", "band")
    per_visit = meas.groupBy("object_id", "ccd_visit_id").agg(F.count(F.lit(1)).alias("n"))
    per_visit = per_visit.join(bands, "ccd_visit_id", "left")
    stats = per_visit.groupBy("object_id").agg(
        F.sum("n").cast("bigint").alias("n_measurements"),
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("band").alias("n_bands"),
    )
    cols = ["n_measurements", "n_visits", "n_bands"]
    return objects.select("object_id").join(stats, "object_id", "left").select(
        "object_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def orphan_visits(meas: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    known = ccd_visit.select("ccd_visit_id")
    per_object = meas.groupBy("ccd_visit_id", "object_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_object.join(known, "ccd_visit_id", "left_anti")
        .groupBy("ccd_visit_id")
        .agg(F.sum("n").cast("bigint").alias("n_measurements"), F.count(F.lit(1)).alias("n_objects"))
    )


def plain_decimal(x: Column) -> Column:
    """A double as the shortest text that reads back as it, without exponent and without a
    bare '.0' (1.23456785E7 becomes 12345678.5, 1.0E-5 becomes 0.00001, 5.0 becomes 5)."""
    s = x.cast("string")
    # Some Java versions print 2.0E23 as 1.9999999999999998E23, one digit more than it takes.
    shorter = F.round(F.substring_index(s, "E", 1).try_cast("decimal(18,17)"), 15).cast("string")
    shorter = F.concat(shorter, F.regexp_extract(s, "E.*", 0))
    s = F.when(s.contains("E") & (shorter.try_cast("double") == x), shorter).otherwise(s)
    mant = F.regexp_extract(s, SCIENTIFIC, 0)
    sign = F.regexp_extract(s, SCIENTIFIC, 1)
    intp = F.regexp_extract(s, SCIENTIFIC, 2)
    frac = F.regexp_extract(s, SCIENTIFIC, 3)
    exp = F.regexp_extract(s, SCIENTIFIC, 4).try_cast("int")
    digits = F.concat(intp, F.regexp_replace(frac, "0+$", ""))
    point = F.length(intp) + exp
    big = F.when(
        point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)))
    ).otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.concat(sign, F.when(point <= 0, small).otherwise(big))
    return F.when(mant != F.lit(""), expanded).otherwise(F.regexp_replace(s, r"\.0$", ""))


def selected_measurements(wide_lines: DataFrame, forced_lines: DataFrame) -> DataFrame:
    """Measurements of objects whose wide-catalog lines pass the ellipticity open range,
    with a semicolon record of ids and flux."""
    selected = (
        keep_rows(wide_selection_lines(wide_lines), F.col("valid") & ue1_passes(), ["object_id"])
        .distinct()
    )
    meas = measurements(forced_lines).select(*MEASUREMENT_KEY)
    chosen = meas.join(selected, "object_id", "left_semi").select(*MEASUREMENT_KEY)
    record = F.concat_ws(
        ";", F.col("object_id").cast("string"), F.col("ccd_visit_id").cast("string"), plain_decimal(F.col("psf_flux"))
    )
    return chosen.select(*MEASUREMENT_KEY, record.alias("record"))


def nightly_rows(meas: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    rows = with_visits(meas, ccd_visit)
    return rows.select(
        *MEASUREMENT_KEY, F.coalesce(F.col("band"), F.lit("unknown")).alias("band"), "obs_start",
        night_of(F.col("obs_start")).alias("night"),
    )


def lateness(forced_lines: DataFrame, files: DataFrame, ccd_visit: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Per forced file: latest observation among its known visits and the landing lag."""
    parts = split_line("line", ";", 3)
    used = forced_lines.select("path", as_long(field(parts, 2)).alias("ccd_visit_id")).where(F.col("ccd_visit_id").isNotNull())
    per_file_visit = used.distinct()
    last = per_file_visit.join(ccd_visit.select("ccd_visit_id", "obs_start"), "ccd_visit_id").groupBy("path").agg(
        F.max("obs_start").alias("last_obs")
    )
    lag = (F.unix_micros("modified_at") - F.unix_micros("last_obs")) / F.lit(3.6e9)
    return files.select("path", "modified_at").join(last, "path", "left").select(
        "path", "modified_at", "last_obs", lag.alias("lag_hours"),
        F.coalesce(lag > F.lit(late_hours), F.lit(False)).alias("late"),
    )


def write_measurements(forced_lines: DataFrame, table_out: str, rejected_out: str) -> None:
    """Write the typed measurement table and set invalid lines aside (path, line_no, line)."""
    measurements(forced_lines).write.mode("errorifexists").parquet(table_out)
    write_set_aside(keep_rejected(forced_measurement_lines(forced_lines)), rejected_out)


def write_selected_export(wide_lines: DataFrame, forced_lines: DataFrame, out: str) -> None:
    write_lines(selected_measurements(wide_lines, forced_lines), "record", out)


def write_nightly_table(rows: DataFrame, path: str) -> None:
    """Write rows split into night=/band= folders, replacing all of the nights being written.

    Partitions are dealt by size, so a busy night is written by several tasks. Spark replaces
    the folders it writes to; a night that had a band which it no longer has is written once
    more as a whole, so that the old band goes too."""
    spark = rows.sparkSession
    parts = rows.select("night", F.col("band").alias("new_band")).distinct()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    outdated = []
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        before = spark.read.schema(rows.schema).parquet(path).select("night", "band").distinct()
        gone = before.join(parts.select("night").distinct(), "night", "left_semi").join(
            parts, (before.night == parts.night) & (before.band == parts.new_band), "left_anti"
        )
        outdated = [row["night"] for row in gone.select("night").distinct().collect()]
    dealt = rows.hint("rebalance", "night", "band").write.mode("overwrite")
    dealt.option("partitionOverwriteMode", "dynamic").partitionBy("night", "band").parquet(path)
    for night in outdated:
        one = rows.where(F.col("night") == F.lit(night)).drop("night")
        one.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("band").parquet(f"{path}/night={night}")


# Queries over a release folder.


def _meas(spark, tables_dir):
    return measurements(read_lines(spark, tables_dir, "forced_source"))


def forced_source_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _meas(spark, tables_dir)


def forced_visit_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_visits(_meas(spark, tables_dir), read_table(spark, tables_dir, "ccd_visit"))


def join_export_current_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forced_with_current_objects(
        read_lines(spark, tables_dir, "forced_source"), current_objects(read_lines(spark, tables_dir, "object"))
    )


def forced_without_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_objects(_meas(spark, tables_dir), current_objects(read_lines(spark, tables_dir, "object")))


def objects_without_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return objects_without(_meas(spark, tables_dir), current_objects(read_lines(spark, tables_dir, "object")))


def measurements_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_object_counts(
        _meas(spark, tables_dir), current_objects(read_lines(spark, tables_dir, "object")), read_table(spark, tables_dir, "ccd_visit")
    )


def orphan_visit_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_visits(_meas(spark, tables_dir), read_table(spark, tables_dir, "ccd_visit"))


def selected_objects_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selected_measurements(read_lines(spark, tables_dir, "object_wide"), read_lines(spark, tables_dir, "forced_source"))


def measurements_by_night_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_rows(_meas(spark, tables_dir), read_table(spark, tables_dir, "ccd_visit"))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness(
        read_lines(spark, tables_dir, "forced_source"),
        read_landed_files(spark, tables_dir, "forced_source"),
        read_table(spark, tables_dir, "ccd_visit"),
    )


# Reference SQL (DuckDB, tables as views under their own names).

FORCED_SOURCE_TO_TABLE_SQL = f"""
WITH {measurements_cte()}
SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags, landed_at FROM meas"""

FORCED_VISIT_JOIN_SQL = f"""
WITH {visit_rows_cte()}
SELECT * FROM vrows"""

JOIN_EXPORT_CURRENT_OBJECTS_SQL = f"""
WITH {current_objects_cte()},
fl AS (
  SELECT path, line_no, {as_int('f[1]')} AS object_id, f[3] AS psf_flux
  FROM (SELECT *, string_split(line, ';') AS f FROM forced_source_lines) WHERE len(f) >= 3)
SELECT path, line_no, object_id, psf_flux, ra, decl FROM fl JOIN cur USING (object_id)"""

FORCED_WITHOUT_OBJECT_SQL = f"""
WITH {current_objects_cte()}, {measurements_cte()}
SELECT object_id, count(*) AS n_measurements, count(DISTINCT ccd_visit_id) AS n_visits
FROM meas WHERE object_id NOT IN (SELECT object_id FROM cur) GROUP BY object_id"""

OBJECTS_WITHOUT_MEASUREMENTS_SQL = f"""
WITH {current_objects_cte()}, {measurements_cte()}
SELECT object_id, ra, decl FROM cur WHERE object_id NOT IN (SELECT object_id FROM meas)"""

MEASUREMENTS_PER_OBJECT_SQL = f"""
WITH {current_objects_cte()}, {measurements_cte()},
per AS (
  SELECT m.object_id, count(*) AS n_measurements, count(DISTINCT m.ccd_visit_id) AS n_visits,
         count(DISTINCT lower(trim(v.band))) AS n_bands
  FROM meas m LEFT JOIN ccd_visit v USING (ccd_visit_id) GROUP BY m.object_id)
SELECT object_id, coalesce(n_measurements, 0) AS n_measurements, coalesce(n_visits, 0) AS n_visits,
       coalesce(n_bands, 0) AS n_bands
FROM cur LEFT JOIN per USING (object_id)"""

ORPHAN_VISIT_MEASUREMENTS_SQL = f"""
WITH {measurements_cte()}
SELECT ccd_visit_id, count(*) AS n_measurements, count(DISTINCT object_id) AS n_objects
FROM meas WHERE ccd_visit_id NOT IN (SELECT ccd_visit_id FROM ccd_visit) GROUP BY ccd_visit_id"""

SELECTED_OBJECTS_EXPORT_SQL = f"""
WITH {wide_selection_cte()}, {measurements_cte()}
SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags,
       CAST(object_id AS VARCHAR) || ';' || CAST(ccd_visit_id AS VARCHAR) || ';' ||
       regexp_replace(CAST(psf_flux AS VARCHAR), '\\.0$', '') AS record
FROM meas WHERE object_id IN (SELECT object_id FROM wide WHERE valid AND ue1_sg > 0.17 AND ue1_sg < 0.18)"""

MEASUREMENTS_BY_NIGHT_TABLE_SQL = f"""
WITH {visit_rows_cte()}
SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags, coalesce(band, 'unknown') AS band, obs_start,
       CAST(obs_start - INTERVAL 12 HOUR AS DATE) AS night
FROM vrows"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH fv AS (
  SELECT DISTINCT path, {as_int('f[2]')} AS ccd_visit_id
  FROM (SELECT path, string_split(line, ';') AS f FROM forced_source_lines) WHERE len(f) >= 2),
last AS (SELECT path, max(obs_start) AS last_obs FROM fv JOIN ccd_visit USING (ccd_visit_id) GROUP BY path)
SELECT l.path, l.modified_at, last_obs,
       (epoch_us(l.modified_at) - epoch_us(last_obs)) / 3.6e9 AS lag_hours,
       coalesce((epoch_us(l.modified_at) - epoch_us(last_obs)) / 3.6e9 > 168, false) AS late
FROM landed_files l LEFT JOIN last USING (path) WHERE l.dataset = 'forced_source'"""
