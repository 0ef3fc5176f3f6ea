"""Observing seasons of each object on the landing stream.

A season is a run of measurements of one object in one band without a long gap in time. No
measurement is too late to count: a late delivery may lengthen a season, or fill the gap
between two and join them. Each season is kept as its ends and sums, so what is known of an
object grows with the years of the survey and not with the measurements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.photometry import normal_band
from starloom.plans.photometry import GROUP, weighted
from starloom.streaming.jobs import stream_measurements
from starloom.streaming.landing import (
    read_deliveries,
    run_until_caught_up,
    use_disk_backed_state,
    write_batch_log,
)

SEASON_GAP_DAYS = 60
SEASON = ["first", "last", "n", "weight", "weighted_flux"]


def merged_seasons(parts: DataFrame, gap_days: int = SEASON_GAP_DAYS) -> DataFrame:
    """Parts of seasons (`first` and `last` in microseconds, and sums) joined where no long gap is between them."""
    by_start = Window.partitionBy(*GROUP).orderBy("first")
    # A season starts where everything before has ended more than a gap ago.
    ended = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - ended > gap_days * 86_400_000_000, F.lit(True))
    marked = parts.withColumn("starts", starts.cast("int"))
    numbered = marked.withColumn("season", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.sum(c).alias(c) for c in ("n", "weight", "weighted_flux")]
    return numbered.groupBy(*GROUP, "season").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums).select(*GROUP, *SEASON)


def latest_seasons(log: DataFrame) -> DataFrame:
    """The seasons of each object and band as the last micro-batch that touched them left them."""
    latest = F.max("batch_id").over(Window.partitionBy(*GROUP))
    return log.withColumn("latest", latest).where("batch_id = latest").select(*GROUP, *SEASON)


def follow_seasons(
    spark: SparkSession, landing_dir: str, ccd_visit: DataFrame, log_dir: str, checkpoint_dir: str, gap_days: int = SEASON_GAP_DAYS
) -> None:
    """Update the seasons of every object and band that a delivery has new measurements of.

    A season ends where more than `gap_days` pass before the next measurement. Each micro-batch
    logs the seasons of the objects it touched; repeated measurements count once."""
    use_disk_backed_state(spark)
    visits = ccd_visit.select("ccd_visit_id", "obs_start", normal_band(F.col("band")).alias("band"))
    at, w = F.unix_micros("obs_start"), F.col("w")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = weighted(batch.join(visits, "ccd_visit_id"))
        # One part for each moment, so that no object has more parts than the survey has exposures.
        parts = rows.groupBy(*GROUP, at.alias("first")).agg(
            F.max(at).alias("last"), F.count(F.lit(1)).alias("n"), F.sum("w").alias("weight"), F.sum(w * F.col("psf_flux")).alias("weighted_flux")
        ).persist()
        try:
            known = parts
            if batch_id > 0:
                log = batch.sparkSession.read.parquet(log_dir).where(F.col("batch_id") < batch_id)
                known = parts.unionByName(latest_seasons(log.join(parts.select(*GROUP).distinct(), GROUP, "left_semi")))
            write_batch_log(merged_seasons(known, gap_days), batch_id, log_dir)
        finally:
            parts.unpersist()

    meas = stream_measurements(read_deliveries(spark, landing_dir))
    run_until_caught_up(meas.writeStream.outputMode("update").foreachBatch(update), checkpoint_dir)


def object_seasons(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per object, band and season, seasons still open included."""
    return latest_seasons(spark.read.parquet(log_dir)).select(
        *GROUP, F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
        F.col("n").alias("n_measurements"), (F.col("weighted_flux") / F.col("weight")).alias("wmean_flux"),
    )
