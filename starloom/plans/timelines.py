"""What happens to an object over time: bright episodes, revisits, and colours at a moment.

One object holds a large share of all measurements, so no job here sorts an object's whole
timeline in one task. Measurements are cut into blocks of days; each block is worked on by
itself, and what one needs from the blocks around it is a single row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.photometry import night_of
from starloom.plans.measurements import MEASUREMENT_KEY
from starloom.plans.photometry import STATS_CTE, USABLE_ROWS, GROUP, band_stats, calibrated, visit_rows, weighted
from starloom.plans.sql_rules import visit_rows_cte
from starloom.sources.tables import read_table

MOMENT = ["obs_start", "ccd_visit_id", "psf_flux", "psf_flux_err", "flags"]
DAY_MICROS = 86_400_000_000


def block_of(days: int) -> Column:
    return F.floor(F.unix_micros("obs_start") / F.lit(days * DAY_MICROS)).alias("block")


def bright_episodes(rows: DataFrame, sigma: float = 5.0, min_n: int = 3, block_days: int = 16) -> DataFrame:
    """Unbroken runs of measurements more than `sigma` errors above the object's mean in a band.

    Only a measurement that is not bright ends an episode, never a gap in time. Runs are found
    block by block, and those that no other measurement parts are put together."""
    stats = band_stats(rows).where(F.col("n") >= min_n).select(*GROUP, "wmean_flux")
    bright = (F.col("psf_flux") - F.col("wmean_flux")) / F.col("psf_flux_err") > F.lit(sigma)
    marked = weighted(rows).join(stats, GROUP).select(*GROUP, *MOMENT, bright.alias("bright"), block_of(block_days))
    quiet = F.when(F.col("bright"), 0).otherwise(1)
    # A run is known by how many measurements before it are not bright: first in its block, then in all.
    order = Window.partitionBy(*GROUP, "block").orderBy(*MOMENT)
    runs = marked.withColumn("run", F.sum(quiet).over(order)).where("bright").groupBy(*GROUP, "block", "run").agg(
        F.min("obs_start").alias("started_at"), F.max("obs_start").alias("ended_at"),
        F.count(F.lit(1)).alias("n_points"), F.max("psf_flux").alias("peak_flux"),
    )
    earlier = Window.partitionBy(*GROUP).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy(*GROUP, "block").agg(F.sum(quiet).alias("quiet"))
    blocks = blocks.select(*GROUP, "block", F.coalesce(F.sum("quiet").over(earlier), F.lit(0)).alias("before"))
    episodes = runs.join(blocks, [*GROUP, "block"]).groupBy(*GROUP, (F.col("before") + F.col("run")).alias("episode")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_points").alias("n_points"), F.max("peak_flux").alias("peak_flux"),
    )
    number = F.row_number().over(Window.partitionBy(*GROUP).orderBy("episode")).cast("long")
    return episodes.select(*GROUP, number.alias("episode_no"), "started_at", "ended_at", "n_points", "peak_flux")


def revisits(rows: DataFrame) -> DataFrame:
    """How often each number of nights passes before an object is measured in the same band again.

    Measurements are reduced to distinct nights before the shuffle, so an object has at most
    one row per band and night of the survey."""
    nights = rows.where("band is not null").select(*GROUP, night_of(F.col("obs_start")).alias("night")).distinct()
    before = F.lag("night").over(Window.partitionBy(*GROUP).orderBy("night"))
    gaps = nights.select("band", F.date_diff("night", before).alias("gap_nights")).where("gap_nights is not null")
    return gaps.groupBy("band", "gap_nights").agg(F.count(F.lit(1)).alias("n_revisits"))


def nearest_colours(magnitudes: DataFrame, blue: str = "g", red: str = "r", block_days: int = 16) -> DataFrame:
    """Each `blue` measurement with the `red` one of its object that is nearest in time, and their colour.

    `magnitudes` has the measurement key, band, obs_start, mag and mag_err. Ties go to the earlier
    partner, then to the smaller key. Partners come from the same block, or from the nearest
    blocks before and after that have one."""
    partner = F.struct("obs_start", "ccd_visit_id", "psf_flux", "psf_flux_err", "flags", "mag", "mag_err")
    both = magnitudes.where(F.col("band").isin(blue, red)).withColumn("block", block_of(block_days))
    both = both.withColumn("partner", F.when(F.col("band") == red, partner))
    edges = both.groupBy("object_id", "block").agg(F.min("partner").alias("first"), F.max(F.struct("partner.obs_start")).alias("last"))
    # The last moment's partner is the smallest of those at that moment.
    latest = both.join(edges.select("object_id", "block", F.col("last.obs_start").alias("obs_start")), ["object_id", "block", "obs_start"])
    latest = latest.groupBy("object_id", "block").agg(F.min("partner").alias("latest"))
    line = Window.partitionBy("object_id").orderBy("block")
    ahead = Window.partitionBy("object_id").orderBy(F.desc("block"))
    around = edges.join(latest, ["object_id", "block"], "left").select(
        "object_id", "block",
        F.last("latest", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1)).alias("before_block"),
        F.last("first", ignorenulls=True).over(ahead.rowsBetween(Window.unboundedPreceding, -1)).alias("after_block"),
    )
    # Of partners at one moment the smallest comes last in time order, and last in reverse order too.
    within = Window.partitionBy("object_id", "block")
    before = F.last("partner", ignorenulls=True).over(within.orderBy("obs_start", F.col("partner").desc_nulls_last()))
    after = F.last("partner", ignorenulls=True).over(within.orderBy(F.desc("obs_start"), F.col("partner").desc_nulls_last()))
    paired = both.withColumns({"before": before, "after": after}).where(F.col("band") == blue).join(around, ["object_id", "block"])
    early, late = F.coalesce("before", "before_block"), F.coalesce("after", "after_block")
    own = F.unix_micros("obs_start")
    nearer = (own - F.unix_micros(early["obs_start"])) <= (F.unix_micros(late["obs_start"]) - own)
    chosen = paired.withColumn("r", F.when(late.isNull() | nearer, early).otherwise(late)).where("r is not null")
    return chosen.select(
        *MEASUREMENT_KEY, F.col("r.ccd_visit_id").alias("r_ccd_visit_id"),
        ((F.unix_micros("r.obs_start") - own) / F.lit(1e6)).alias("gap_seconds"), (F.col("mag") - F.col("r.mag")).alias("g_r"),
        F.sqrt(F.col("mag_err") * F.col("mag_err") + F.col("r.mag_err") * F.col("r.mag_err")).alias("g_r_err"),
    )


# Queries over a release folder.


def brightening_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bright_episodes(visit_rows(spark, tables_dir))


def revisit_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisits(visit_rows(spark, tables_dir))


def instant_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = read_table(spark, tables_dir, "ccd_visit").select("ccd_visit_id", "obs_start")
    return nearest_colours(calibrated(visit_rows(spark, tables_dir)).join(times, "ccd_visit_id"))


# Reference SQL (DuckDB, tables as views under their own names).

BRIGHTENING_EPISODES_SQL = f"""
WITH {visit_rows_cte()}, {STATS_CTE},
z AS (SELECT *, (psf_flux - wmean_flux) / psf_flux_err > 5 AS bright
      FROM {USABLE_ROWS.replace('vrows', 'vrows JOIN stats USING (object_id, band)')} AND n >= 3),
r AS (SELECT *, count(*) FILTER (NOT bright) OVER (
        PARTITION BY object_id, band ORDER BY obs_start, ccd_visit_id, psf_flux, psf_flux_err, flags) AS run FROM z)
SELECT object_id, band, row_number() OVER (PARTITION BY object_id, band ORDER BY run) AS episode_no,
       min(obs_start) AS started_at, max(obs_start) AS ended_at, count(*) AS n_points, max(psf_flux) AS peak_flux
FROM r WHERE bright GROUP BY object_id, band, run"""

REVISIT_CADENCE_SQL = f"""
WITH {visit_rows_cte()},
n AS (SELECT DISTINCT object_id, band, CAST(obs_start - INTERVAL 12 HOUR AS DATE) AS night FROM vrows WHERE band IS NOT NULL),
g AS (SELECT band, CAST(night - lag(night) OVER (PARTITION BY object_id, band ORDER BY night) AS INTEGER) AS gap_nights FROM n)
SELECT band, gap_nights, count(*) AS n_revisits FROM g WHERE gap_nights IS NOT NULL GROUP BY ALL"""

INSTANT_COLORS_SQL = f"""
WITH {visit_rows_cte()},
m AS (SELECT *, zero_point - 2.5 * log10(psf_flux) AS mag, (2.5 / ln(10)) * psf_flux_err / psf_flux AS mag_err
      FROM vrows WHERE psf_flux > 0 AND psf_flux_err > 0),
p AS (SELECT g.*, r.ccd_visit_id AS r_ccd_visit_id, (epoch_us(r.obs_start) - epoch_us(g.obs_start)) / 1e6 AS gap_seconds,
             g.mag - r.mag AS g_r, sqrt(g.mag_err ^ 2 + r.mag_err ^ 2) AS g_r_err,
             row_number() OVER (PARTITION BY g.object_id, g.ccd_visit_id, g.psf_flux, g.psf_flux_err, g.flags
               ORDER BY abs(epoch_us(r.obs_start) - epoch_us(g.obs_start)), r.obs_start, r.ccd_visit_id, r.psf_flux, r.psf_flux_err, r.flags) AS rn
      FROM m g JOIN m r ON g.object_id = r.object_id AND g.band = 'g' AND r.band = 'r')
SELECT object_id, ccd_visit_id, psf_flux, psf_flux_err, flags, r_ccd_visit_id, gap_seconds, g_r, g_r_err FROM p WHERE rn = 1"""
