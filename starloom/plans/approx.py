"""Approximate summaries of forced photometry: distinct counts by HyperLogLog++, rank-bounded
quantiles and heavy-hitter object ids.

Distinct object counts do not need measurements de-duplicated first: the ids of valid
lines are the ids of the measurements, so the sketch is built straight from the scan
and merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.validity import forced_measurement_lines, join_lines
from starloom.plans.measurements import measurements, with_visits
from starloom.sources.tables import read_lines, read_table
from starloom.operators.rows import keep_valid

# Relative standard deviations of the HyperLogLog++ sketches: 0.8% per visit (5% bound)
# and 0.57% overall (2% bound), leaving 3.5 standard deviations or more of margin.
PER_VISIT_RSD = 0.01
TOTAL_RSD = 0.007
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def valid_ids(forced_lines: DataFrame) -> DataFrame:
    return keep_valid(forced_measurement_lines(forced_lines), ["object_id", "ccd_visit_id"])


def distinct_objects_per_visit(forced_lines: DataFrame, rsd: float = PER_VISIT_RSD) -> DataFrame:
    return valid_ids(forced_lines).groupBy("ccd_visit_id").agg(
        F.approx_count_distinct("object_id", rsd).cast("double").alias("n_objects_est")
    )


def distinct_objects(forced_lines: DataFrame, rsd: float = TOTAL_RSD) -> DataFrame:
    return valid_ids(forced_lines).agg(F.approx_count_distinct("object_id", rsd).cast("double").alias("n_objects_est"))


def flux_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("psf_flux", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("band", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitters(forced_lines: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Key texts holding at least `report_share` of all valid lines, with their line counts.

    Counts per key are merged map-side; the total comes from a scalar subquery over the
    same lines, so the threshold is applied without collecting anything. A share of 0.75%
    reports every key above 1% and none below 0.5%."""
    keyed = keep_valid(join_lines(forced_lines, {}), ["deep_source_id"])
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("deep_source_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(report_share)).select(
        "deep_source_id", F.col("n").cast("double").alias("est_lines")
    )


# Queries over a release folder.


def approx_distinct_objects_per_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_objects_per_visit(read_lines(spark, tables_dir, "forced_source"))


def approx_distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_objects(read_lines(spark, tables_dir, "forced_source"))


def approx_flux_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_visits(measurements(read_lines(spark, tables_dir, "forced_source")), read_table(spark, tables_dir, "ccd_visit"))
    return flux_quantiles(rows)


def approx_heavy_hitter_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(read_lines(spark, tables_dir, "forced_source"))
