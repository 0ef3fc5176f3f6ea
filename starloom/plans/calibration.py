"""Zero points of CCD visits corrected by the survey's own repeated measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.two_way_fit import fit_offsets
from starloom.plans.photometry import calibrated, visit_rows
from starloom.session import materialize
from starloom.sources.tables import read_table


def corrected_zero_points(magnitudes: DataFrame, ccd_visit: DataFrame, min_snr: float = 5.0) -> DataFrame:
    """The zero point of each CCD visit at which repeated measurements of objects agree best.

    `magnitudes` has object_id, band, ccd_visit_id, mag, mag_err and snr. An object has one
    magnitude per band and a CCD visit one offset; CCD visits that share no object with others
    keep their zero point. Several measurements of an object in one CCD visit count as their
    weighted mean, so no object has more rows in the fit than there are CCD visits."""
    inverse = F.lit(1.0) / F.col("mag_err")
    good = magnitudes.where(F.col("band").isNotNull() & (F.col("snr") >= min_snr)).withColumn("w", inverse * inverse)
    seen = good.where(F.col("w") < float("inf")).groupBy("object_id", "band", "ccd_visit_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("weight"), (F.sum(F.col("w") * F.col("mag")) / F.sum("w")).alias("value")
    )
    seen = materialize(seen, "calibration-values")
    offsets = fit_offsets(seen, ["object_id", "band"], "ccd_visit_id")
    counts = seen.groupBy("ccd_visit_id", "band").agg(F.sum("n").alias("n_measurements"))
    old = ccd_visit.select("ccd_visit_id", F.col("zero_point").alias("old_zero_point"))
    return counts.join(offsets, "ccd_visit_id").join(old, "ccd_visit_id").select(
        "ccd_visit_id", "band", "n_measurements", "old_zero_point", (F.col("old_zero_point") - F.col("offset")).alias("new_zero_point")
    )


def photometric_self_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected_zero_points(calibrated(visit_rows(spark, tables_dir)), read_table(spark, tables_dir, "ccd_visit"))
