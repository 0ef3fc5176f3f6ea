"""Light-curve statistics over forced measurements joined to their CCD visits.

Per (object, band) statistics are algebraic sums (count, sums of weights and weighted
fluxes, moments, extremes), so Spark merges them map-side and the bright object that
holds a large share of all measurements is no heavier than any other key. Where a row
must be compared with its group (outliers, chi-square), the group statistics are joined
back, and adaptive execution splits the bright object's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.photometry import magnitude, magnitude_error, night_of, normal_band
from starloom.plans.measurements import MEASUREMENT_KEY, measurements, with_visits
from starloom.plans.sql_rules import measurements_cte, visit_rows_cte
from starloom.session import materialize
from starloom.sources.tables import read_lines, read_table

GROUP = ["object_id", "band"]


def visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_visits(measurements(read_lines(spark, tables_dir, "forced_source")), read_table(spark, tables_dir, "ccd_visit"))


def weighted(rows: DataFrame) -> DataFrame:
    """Rows usable for weighted statistics: known band and a positive flux error."""
    inverse = F.lit(1.0) / F.col("psf_flux_err")
    # An error so small that its weight is infinite cannot be weighed against others.
    usable = rows.where(F.col("band").isNotNull() & (F.col("psf_flux_err") > 0)).withColumn("w", inverse * inverse)
    return usable.where(F.col("w") < float("inf"))


def calibrated(rows: DataFrame) -> DataFrame:
    ok = rows.where((F.col("psf_flux") > 0) & (F.col("psf_flux_err") > 0))
    return ok.select(
        *MEASUREMENT_KEY, "band",
        magnitude(F.col("psf_flux"), F.col("zero_point")).alias("mag"),
        magnitude_error(F.col("psf_flux"), F.col("psf_flux_err")).alias("mag_err"),
        (F.col("psf_flux") / F.col("psf_flux_err")).alias("snr"),
    )


def band_stats(rows: DataFrame) -> DataFrame:
    """Per object and band: n, mean, inverse-variance weighted mean, sample spread, and range."""
    f, w = F.col("psf_flux"), F.col("w")
    return weighted(rows).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(f).alias("mean_flux"),
        (F.sum(f * w) / F.sum(w)).alias("wmean_flux"),
        F.stddev_samp(f).alias("std_flux"),
        F.min(f).alias("min_flux"),
        F.max(f).alias("max_flux"),
    )


def flux_stats(rows: DataFrame) -> DataFrame:
    return band_stats(rows).select(*GROUP, "n", "mean_flux", "wmean_flux", "std_flux", "min_flux", "max_flux")


def chi2(rows: DataFrame) -> DataFrame:
    """Chi-square about the weighted mean. The mean is joined back before the squares are
    summed: the difference of two large sums would lose the digits that matter."""
    stats = band_stats(rows).where(F.col("n") >= 2).select(*GROUP, "n", "wmean_flux")
    off = (F.col("psf_flux") - F.col("wmean_flux")) / F.col("psf_flux_err")
    sums = weighted(rows).join(stats, GROUP).groupBy(*GROUP).agg(F.first("n").alias("n"), F.sum(off * off).alias("chi2"))
    return sums.withColumn("dof", (F.col("n") - 1).cast("bigint")).withColumn("reduced_chi2", F.col("chi2") / F.col("dof"))


def candidates(chi: DataFrame, min_n: int = 5, min_reduced: float = 10.0) -> DataFrame:
    """Objects with at least one strongly varying band; the top band is the one with the
    largest reduced chi-square, ties to the alphabetically first band."""
    q = chi.where((F.col("n") >= min_n) & (F.col("reduced_chi2") > min_reduced))
    best = F.min(F.struct((-F.col("reduced_chi2")).alias("k"), F.col("band").alias("b")))
    return q.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_bands"), F.max("reduced_chi2").alias("max_reduced_chi2"), best.alias("_best")
    ).select("object_id", "n_bands", "max_reduced_chi2", F.col("_best")["b"].alias("top_band"))


def outliers(rows: DataFrame, sigma: float = 5.0, min_n: int = 3) -> DataFrame:
    """Measurements more than `sigma` errors from their group's weighted mean (groups of at
    least min_n)."""
    stats = band_stats(rows).where(F.col("n") >= min_n).select(*GROUP, "wmean_flux")
    joined = weighted(rows).drop("w").join(stats, GROUP)
    z = (F.col("psf_flux") - F.col("wmean_flux")) / F.col("psf_flux_err")
    return joined.withColumn("z", z).where(F.abs(F.col("z")) > F.lit(sigma)).select(
        *MEASUREMENT_KEY, "band", "wmean_flux", "z"
    )


def detections(rows: DataFrame, snr: float = 5.0) -> DataFrame:
    det = (F.col("psf_flux") / F.col("psf_flux_err")) >= F.lit(snr)
    return weighted(rows).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(det).alias("n_detected"),
        F.min(F.when(det, F.col("obs_start"))).alias("first_detected"),
        F.max(F.when(det, F.col("obs_start"))).alias("last_detected"),
    )


def curves(rows: DataFrame) -> DataFrame:
    """Per object and band, the measurements ordered by time (then visit, flux, error, flags).

    A light curve is one array by definition, so a group's points meet in one task; the
    points are gathered by a partial aggregation and sorted once per group."""
    point = F.struct("obs_start", "ccd_visit_id", "psf_flux", "psf_flux_err", "flags")
    g = rows.where(F.col("band").isNotNull()).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_points"), F.array_sort(F.collect_list(point)).alias("_pts")
    )
    reorder = F.transform(
        "_pts",
        lambda p: F.struct(
            p["obs_start"].alias("obs_start"), p["psf_flux"].alias("psf_flux"), p["psf_flux_err"].alias("psf_flux_err"),
            p["ccd_visit_id"].alias("ccd_visit_id"), p["flags"].alias("flags"),
        ),
    )
    return g.select(*GROUP, "n_points", reorder.alias("points"))


def visit_quality(meas: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    """Per CCD visit (all of them): measurements, distinct objects and the exact median flux
    error beside the recorded seeing.

    The median comes from ranks within each visit (a sort that spills to disk), not from
    an in-memory buffer of the group's values."""
    by_visit = Window.partitionBy("ccd_visit_id")
    ranked = meas.select(
        "ccd_visit_id", "object_id", "psf_flux_err",
        F.row_number().over(by_visit.orderBy("psf_flux_err")).alias("r"),
        F.count(F.lit(1)).over(by_visit).alias("n"),
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    median = ranked.where((F.col("r") == lo) | (F.col("r") == hi)).groupBy("ccd_visit_id").agg(
        F.avg("psf_flux_err").alias("median_err")
    )
    counts = meas.groupBy("ccd_visit_id", "object_id").agg(F.count(F.lit(1)).alias("k")).groupBy("ccd_visit_id").agg(
        F.sum("k").cast("bigint").alias("n_measurements"), F.count(F.lit(1)).alias("n_objects")
    )
    v = ccd_visit.select("ccd_visit_id", normal_band(F.col("band")).alias("band"), "seeing")
    return v.join(counts, "ccd_visit_id", "left").join(median, "ccd_visit_id", "left").select(
        "ccd_visit_id", "band", "seeing",
        F.coalesce(F.col("n_measurements"), F.lit(0)).cast("bigint").alias("n_measurements"),
        F.coalesce(F.col("n_objects"), F.lit(0)).cast("bigint").alias("n_objects"),
        "median_err",
    )


def band_nights(meas: DataFrame, ccd_visit: DataFrame) -> DataFrame:
    per_visit = meas.groupBy("ccd_visit_id").agg(F.count(F.lit(1)).alias("k"))
    v = ccd_visit.select(
        "ccd_visit_id", "visit_id", "seeing", night_of(F.col("obs_start")).alias("night"),
        F.coalesce(normal_band(F.col("band")), F.lit("unknown")).alias("band"),
    )
    return v.join(per_visit, "ccd_visit_id", "left").groupBy("night", "band").agg(
        F.count_distinct("visit_id").alias("n_visits"),
        F.count(F.lit(1)).alias("n_ccd_visits"),
        F.avg("seeing").alias("mean_seeing"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_measurements"),
    )


def flag_bits(meas: DataFrame, max_bit: int = 30) -> DataFrame:
    """Per flag bit set in any measurement: measurements carrying it and their distinct objects."""
    bits = F.expr(f"filter(sequence(0, {int(max_bit)}), b -> (shiftright(flags, b) & 1) = 1)")
    per_object = (
        meas.where(F.col("flags") != 0)
        .select("object_id", F.explode(bits).alias("bit"))
        .groupBy("bit", "object_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return per_object.groupBy("bit").agg(
        F.sum("k").cast("bigint").alias("n_measurements"), F.count(F.lit(1)).alias("n_objects")
    ).select(F.col("bit").cast("int").alias("bit"), "n_measurements", "n_objects")


#: Points of a curve that one task takes; longer curves are dealt over several.
CURVE_BLOCK = 4096
CURVE_SUMS = ["c", "s", "yc", "ys", "c2", "s2"]


def _curve_sums(t, y, w, first: float, step: float, count: int) -> list:
    """Sums over a curve's points of w cos, w sin, w y cos, w y sin, w cos 2x and w sin 2x, with x = 2 pi f t,
    for `count` frequencies f from `first` on.

    A frequency is a coarse step plus a fine one, so its waves are products of two, and the sums
    over all points one matrix product; only the square root of `count` waves are computed."""
    import numpy as np

    fine = int(np.ceil(np.sqrt(count)))
    low = np.exp(2j * np.pi * step * np.arange(fine)[:, None] * t)
    high = np.exp(2j * np.pi * (first + step * fine * np.arange(-(-count // fine))[:, None]) * t)
    waves = [((high * w) @ low.T), ((high * (w * y)) @ low.T), ((high * high * w) @ (low * low).T)]
    return [part.ravel()[:count] for wave in waves for part in (wave.real, wave.imag)]


def _curve_power(c, s, yc, ys, c2, s2):
    """Numerator and denominator of the generalised Lomb-Scargle power (floating mean), times the curve's
    variance; columns and arrays alike. Weights must add up to 1, and the weighted mean of y be 0."""
    cc, ss, cs = (1 + c2) / 2 - c * c, (1 - c2) / 2 - s * s, s2 / 2 - c * s
    return ss * yc * yc + cc * ys * ys - 2 * cs * yc * ys, cc * ss - cs * cs


#: Below this the points lie at so few phases of a frequency that any curve fits them.
LEAST_SPREAD = 1e-10


def _best_of_curves(f_lo: float, f_hi: float):
    """Best frequency of each short curve. A closure, so that Spark ships it to the Python workers by value."""
    import numpy as np
    import pyarrow as pa

    def best(batches):
        for batch in batches:
            for i in range(len(batch)):
                curve = batch.slice(i, 1)
                t, y, w = (curve.column(c).flatten().to_numpy() for c in ("t", "y", "w"))
                n, variance = curve.column("n_freq")[0].as_py(), float((w * y * y).sum())
                above, below = _curve_power(*_curve_sums(t, y, w, f_lo, (f_hi - f_lo) / (n - 1), n))
                usable = (below > LEAST_SPREAD) & (variance > 0)
                if usable.any():
                    power = np.where(usable, above / np.where(usable, below * variance, 1), -np.inf)
                    k = int(np.argmax(power))
                    names = ["object_id", "band", "n_freq", "n_points"]
                    yield pa.RecordBatch.from_arrays([*(curve.column(c) for c in names), pa.array([k]), pa.array([power[k]])], [*names, "k", "power"])

    return best


def _sums_of_block(f_lo: float, f_hi: float):
    import numpy as np
    import pandas as pd

    def sums(pdf):
        n = int(pdf["n_freq"].iloc[0])
        found = _curve_sums(*(pdf[c].to_numpy() for c in ("t", "y", "w")), f_lo, (f_hi - f_lo) / (n - 1), n)
        return pd.DataFrame({"object_id": pdf["object_id"].iloc[0], "band": pdf["band"].iloc[0], "k": np.arange(n)} | dict(zip(CURVE_SUMS, found)))

    return sums


def best_periods(
    rows: DataFrame, chosen: DataFrame, min_period_days: float = 0.1, max_period_days: float = 100.0, oversample: float = 5.0,
    block: int = CURVE_BLOCK,
) -> DataFrame:
    """Best period of each chosen object by the generalised Lomb-Scargle periodogram
    (floating mean, error weights); one row per object, null where no curve has a period.

    Each curve (object, band) is scored on a uniform frequency grid between the period
    bounds, oversampled relative to its own time span so no peak falls between trial
    frequencies. Power comes from sums over the points, so a curve of more than `block` points is
    dealt over several tasks, whose sums are added per frequency. The best band of an object
    is the one with the highest power.
    """
    f_lo, f_hi = 1.0 / max_period_days, 1.0 / min_period_days
    pts = weighted(rows).join(chosen.select("object_id"), "object_id", "left_semi")
    pts = pts.select(*GROUP, (F.unix_micros("obs_start") / F.lit(86_400e6)).alias("t"), F.col("psf_flux").alias("y"), "w")
    pts = materialize(pts, "periodogram-points")
    # Peaks are about 1/span wide.
    n_freq = F.greatest(F.lit(2), F.floor(F.lit((f_hi - f_lo) * oversample) * (F.max("t") - F.min("t"))) + 1).cast("long")
    curves = pts.groupBy(*GROUP).agg(
        n_freq.alias("n_freq"), F.min("t").alias("start"), F.sum("w").alias("total"), (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("mean"),
        F.count(F.lit(1)).alias("n_points"),
    )
    scaled = pts.join(curves, GROUP).select(
        *GROUP, "n_freq", "n_points", (F.col("t") - F.col("start")).alias("t"), (F.col("y") - F.col("mean")).alias("y"), (F.col("w") / F.col("total")).alias("w")
    )
    # Curves are small but take long, so their number decides on tasks, not their size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = scaled.where(F.col("n_points") <= block).groupBy(*GROUP, "n_freq", "n_points").agg(*(F.collect_list(c).alias(c) for c in ("t", "y", "w")))
    short = lists.repartition(tasks, F.xxhash64(*GROUP)).mapInArrow(
        _best_of_curves(f_lo, f_hi), "object_id long, band string, n_freq long, n_points long, k long, power double"
    )
    long = scaled.where(F.col("n_points") > block)
    dealt = long.withColumn("part", F.pmod(F.xxhash64("t", "y", "w"), F.ceil(F.col("n_points") / F.lit(block))))
    fields = "object_id long, band string, k long, " + ", ".join(f"{c} double" for c in CURVE_SUMS)
    sums = dealt.repartition(tasks, *GROUP, "part").groupBy(*GROUP, "part").applyInPandas(_sums_of_block(f_lo, f_hi), fields)
    sums = sums.groupBy(*GROUP, "k").agg(*(F.sum(c).alias(c) for c in CURVE_SUMS))
    above, below = _curve_power(*map(F.col, CURVE_SUMS))
    variance = long.groupBy(*GROUP, "n_freq", "n_points").agg(F.sum(F.col("w") * F.col("y") * F.col("y")).alias("variance")).where("variance > 0")
    powers = sums.where(below > LEAST_SPREAD).select(*GROUP, "k", (above / below).alias("power"))
    peaks = powers.groupBy(*GROUP).agg(F.max(F.struct("power", (-F.col("k")).alias("k"))).alias("peak")).join(variance, GROUP)
    peaks = peaks.select(*GROUP, (-F.col("peak.k")).alias("k"), "n_freq", (F.col("peak.power") / F.col("variance")).alias("power"), "n_points")
    period = 1 / (F.lit(f_lo) + F.col("k") * F.lit(f_hi - f_lo) / (F.col("n_freq") - 1))
    found = short.unionByName(peaks).withColumn("period_days", period)
    best = found.groupBy("object_id").agg(F.max(F.struct("power", "band", "period_days", "n_points")).alias("_o"))
    return chosen.select("object_id").distinct().join(best, "object_id", "left").select(
        "object_id", *(F.col("_o")[c].alias(c) for c in ("band", "period_days", "power", "n_points"))
    )


# Queries over a release folder.


def calibrated_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibrated(visit_rows(spark, tables_dir))


def object_band_flux_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flux_stats(visit_rows(spark, tables_dir))


def variability_chi2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chi2(visit_rows(spark, tables_dir))


def variable_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates(chi2(visit_rows(spark, tables_dir)))


def flux_outlier_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers(visit_rows(spark, tables_dir))


def detection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detections(visit_rows(spark, tables_dir))


def light_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves(visit_rows(spark, tables_dir))


def periodicity_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = materialize(visit_rows(spark, tables_dir), "period-rows")  # read three times below
    return best_periods(rows, materialize(candidates(chi2(rows)).select("object_id"), "period-objects"))


def visit_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_quality(measurements(read_lines(spark, tables_dir, "forced_source")), read_table(spark, tables_dir, "ccd_visit"))


def band_night_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return band_nights(measurements(read_lines(spark, tables_dir, "forced_source")), read_table(spark, tables_dir, "ccd_visit"))


def forced_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_bits(measurements(read_lines(spark, tables_dir, "forced_source")))


# Reference SQL (DuckDB, tables as views under their own names).

USABLE_ROWS = "vrows WHERE band IS NOT NULL AND psf_flux_err > 0"

CALIBRATED_MAGNITUDES_SQL = f"""
WITH {visit_rows_cte()}
SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags, band,
       zero_point - 2.5 * log10(psf_flux) AS mag, (2.5 / ln(10)) * psf_flux_err / psf_flux AS mag_err,
       psf_flux / psf_flux_err AS snr
FROM vrows WHERE psf_flux > 0 AND psf_flux_err > 0"""

OBJECT_BAND_FLUX_STATS_SQL = f"""
WITH {visit_rows_cte()}
SELECT object_id, band, count(*) AS n, avg(psf_flux) AS mean_flux,
       sum(psf_flux / psf_flux_err ^ 2) / sum(1 / psf_flux_err ^ 2) AS wmean_flux,
       stddev_samp(psf_flux) AS std_flux, min(psf_flux) AS min_flux, max(psf_flux) AS max_flux
FROM {USABLE_ROWS} GROUP BY object_id, band"""

STATS_CTE = f"""
stats AS (
  SELECT object_id, band, count(*) AS n, sum(psf_flux / psf_flux_err ^ 2) / sum(1 / psf_flux_err ^ 2) AS wmean_flux
  FROM {USABLE_ROWS} GROUP BY object_id, band)"""

VARIABILITY_CHI2_SQL = f"""
WITH {visit_rows_cte()}, {STATS_CTE}
SELECT object_id, band, n, sum(((psf_flux - wmean_flux) / psf_flux_err) ^ 2) AS chi2, n - 1 AS dof,
       sum(((psf_flux - wmean_flux) / psf_flux_err) ^ 2) / (n - 1) AS reduced_chi2
FROM {USABLE_ROWS.replace('vrows', 'vrows JOIN stats USING (object_id, band)')} AND n >= 2
GROUP BY object_id, band, n"""

VARIABLE_CANDIDATES_SQL = f"""
WITH chi AS ({VARIABILITY_CHI2_SQL.replace('WITH ', 'WITH ', 1)}),
q AS (SELECT * FROM chi WHERE n >= 5 AND reduced_chi2 > 10)
SELECT object_id, count(*) AS n_bands, max(reduced_chi2) AS max_reduced_chi2,
       arg_min(band, (-reduced_chi2, band)) AS top_band
FROM q GROUP BY object_id"""

FLUX_OUTLIER_MEASUREMENTS_SQL = f"""
WITH {visit_rows_cte()}, {STATS_CTE}
SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags, band, wmean_flux,
       (psf_flux - wmean_flux) / psf_flux_err AS z
FROM {USABLE_ROWS.replace('vrows', 'vrows JOIN stats USING (object_id, band)')} AND n >= 3
     AND abs((psf_flux - wmean_flux) / psf_flux_err) > 5"""

DETECTION_COUNTS_SQL = f"""
WITH {visit_rows_cte()}
SELECT object_id, band, count(*) AS n, count(*) FILTER (psf_flux / psf_flux_err >= 5) AS n_detected,
       min(obs_start) FILTER (psf_flux / psf_flux_err >= 5) AS first_detected,
       max(obs_start) FILTER (psf_flux / psf_flux_err >= 5) AS last_detected
FROM {USABLE_ROWS} GROUP BY object_id, band"""

LIGHT_CURVES_SQL = f"""
WITH {visit_rows_cte()}
SELECT object_id, band, count(*) AS n_points,
       list({{'obs_start': obs_start, 'psf_flux': psf_flux, 'psf_flux_err': psf_flux_err,
              'ccd_visit_id': ccd_visit_id, 'flags': flags}}
            ORDER BY obs_start, ccd_visit_id, psf_flux, psf_flux_err, flags) AS points
FROM vrows WHERE band IS NOT NULL GROUP BY object_id, band"""

VISIT_QUALITY_SUMMARY_SQL = f"""
WITH {measurements_cte()},
per AS (SELECT ccd_visit_id, count(*) AS n_measurements, count(DISTINCT object_id) AS n_objects,
               median(psf_flux_err) AS median_err FROM meas GROUP BY ccd_visit_id)
SELECT ccd_visit_id, lower(trim(band)) AS band, seeing, coalesce(n_measurements, 0) AS n_measurements,
       coalesce(n_objects, 0) AS n_objects, median_err
FROM ccd_visit LEFT JOIN per USING (ccd_visit_id)"""

BAND_NIGHT_SUMMARY_SQL = f"""
WITH {measurements_cte()},
per AS (SELECT ccd_visit_id, count(*) AS k FROM meas GROUP BY ccd_visit_id)
SELECT CAST(obs_start - INTERVAL 12 HOUR AS DATE) AS night, coalesce(lower(trim(band)), 'unknown') AS band,
       count(DISTINCT visit_id) AS n_visits, count(*) AS n_ccd_visits, avg(seeing) AS mean_seeing,
       coalesce(sum(k), 0) AS n_measurements
FROM ccd_visit LEFT JOIN per USING (ccd_visit_id) GROUP BY 1, 2"""

FORCED_FLAG_SUMMARY_SQL = f"""
WITH {measurements_cte()},
bits AS (SELECT object_id, b FROM meas, range(0, 31) t(b) WHERE (flags >> b) & 1 = 1)
SELECT CAST(b AS INTEGER) AS bit, count(*) AS n_measurements, count(DISTINCT object_id) AS n_objects
FROM bits GROUP BY b"""
