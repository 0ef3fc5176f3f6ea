"""How much objects change in brightness, depending on the time between two measurements."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from starloom.functions.photometry import night_of
from starloom.plans.photometry import GROUP, calibrated, visit_rows
from starloom.plans.release import usual_class
from starloom.plans.sql_rules import visit_rows_cte
from starloom.sources.tables import read_table

UNLABELED = "UNLABELED"
LAGS = 1 << 20


def night_curves(magnitudes: DataFrame) -> DataFrame:
    """Per object and band, the measurements reduced to one entry per night: their number, mean
    magnitude, squared deviations from it and squared errors.

    An object has at most one entry per night of the survey, however often it is measured."""
    n = F.count(F.lit(1))
    nights = magnitudes.groupBy(*GROUP, F.unix_date("night").alias("day")).agg(
        n.alias("n"), F.avg("mag").alias("mean"), (F.var_pop("mag") * n).alias("off"), F.sum(F.col("mag_err") * F.col("mag_err")).alias("err")
    )
    return nights.groupBy(*GROUP).agg(F.collect_list(F.struct("day", "n", "mean", "off", "err")).alias("nights"))


def lag_sums(day: np.ndarray, n: np.ndarray, mean: np.ndarray, off: np.ndarray, err: np.ndarray, curve: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Number of pairs, squared differences and squared errors, for each curve and lag.

    Nights are sorted by curve and day. The sums of a curve and lag stand at start[curve] + lag.
    The sums over all pairs between two nights follow from what is known of each night."""
    sums = np.zeros((3, start[-1]))
    a = np.arange(len(day))
    at = start[curve]
    for column, values in zip(sums, (n * (n - 1) / 2, n * off, (n - 1) * err)):
        np.add.at(column, at, values)
    for step in range(1, len(day)):
        a = a[: np.searchsorted(a, len(day) - step)]
        a = a[curve[a] == curve[a + step]]
        if not len(a):
            break
        b = a + step
        apart = mean[a] - mean[b]
        pairs = n[a] * n[b]
        at = start[curve[a]] + day[b] - day[a]
        for column, values in zip(sums, (pairs, n[b] * off[a] + n[a] * off[b] + pairs * apart * apart, n[b] * err[a] + n[a] * err[b])):
            np.add.at(column, at, values)
    return sums


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nights = batch.column("nights")
        curve = np.repeat(np.arange(len(batch)), nights.value_lengths().to_numpy())
        day, n, *sums = (c.to_numpy(zero_copy_only=False) for c in nights.flatten().flatten())
        order = np.lexsort((day, curve))
        rows = [day[order].astype(np.int64), n[order].astype(float), *(c[order] for c in sums)]
        edge = np.searchsorted(curve, np.arange(len(batch) + 1))
        start = np.concatenate([[0], np.cumsum(rows[0][edge[1:] - 1] - rows[0][edge[:-1]] + 1)])
        first = 0
        while first < len(batch):  # as many curves at a time as have LAGS lags, one at least
            last = max(first + 1, int(np.searchsorted(start, start[first] + LAGS, "right")) - 1)
            part, begin = slice(edge[first], edge[last]), start[first : last + 1] - start[first]
            pairs, sq_diff, sq_err = lag_sums(*(r[part] for r in rows), curve[part] - first, begin)
            found = np.flatnonzero(pairs)
            owner = np.searchsorted(begin, found, "right") - 1
            out = {name: batch.column(name).take(pa.array(first + owner)) for name in batch.schema.names if name != "nights"}
            out["lag_nights"] = pa.array((found - begin[owner]).astype(np.int32))
            out |= {"pairs": pa.array(pairs[found].astype(np.int64)), "sq_diff": pa.array(sq_diff[found]), "sq_err": pa.array(sq_err[found])}
            yield pa.RecordBatch.from_pydict(out)
            first = last


def night_pairs(curves: DataFrame) -> DataFrame:
    """Per curve and lag in nights: the number of pairs of measurements, and the sums over them of
    the squared magnitude difference and of both squared errors, beside the curve's other columns.

    Each curve is summed by itself and its rows are passed on at once, so a task never holds the
    lags of more than a few curves."""
    added = {"lag_nights": IntegerType(), "pairs": LongType(), "sq_diff": DoubleType(), "sq_err": DoubleType()}
    kept = curves.drop("nights").schema.fields
    return curves.mapInArrow(_pairs, StructType([*kept, *(StructField(*field) for field in added.items())]))


def variability(magnitudes: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean squared magnitude difference by spectroscopic class, band and lag, beside what noise explains.

    Both means are taken over each object's pairs first and then over objects, so an object that
    is measured often weighs no more than another. Classes are joined to the curves, which are far
    fewer than their lags."""
    curves = night_curves(magnitudes).join(usual_class(truth), "object_id", "left")
    labeled = curves.select(F.coalesce("spec_class", F.lit(UNLABELED)).alias("spec_class"), "band", "nights")
    return night_pairs(labeled).groupBy("spec_class", "band", "lag_nights").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("pairs").alias("n_pairs"),
        F.avg(F.col("sq_diff") / F.col("pairs")).alias("mean_sq_diff"), F.avg(F.col("sq_err") / F.col("pairs")).alias("mean_sq_err"),
    )


def variability_by_time_lag(spark: SparkSession, tables_dir: str, least_snr: float = 5.0) -> DataFrame:
    nights = read_table(spark, tables_dir, "ccd_visit").select("ccd_visit_id", night_of(F.col("obs_start")).alias("night"))
    clear = calibrated(visit_rows(spark, tables_dir)).where(F.col("band").isNotNull() & (F.col("snr") >= least_snr))
    return variability(clear.join(nights, "ccd_visit_id"), read_table(spark, tables_dir, "object_truth"))


# Reference SQL (DuckDB, tables as views under their own names): every pair is compared.

VARIABILITY_BY_TIME_LAG_SQL = f"""
WITH {visit_rows_cte()},
m AS (SELECT object_id, band, CAST(obs_start - INTERVAL 12 HOUR AS DATE) AS night,
             zero_point - 2.5 * log10(psf_flux) AS mag, (2.5 / ln(10)) * psf_flux_err / psf_flux AS mag_err,
             row_number() OVER (ORDER BY object_id, ccd_visit_id, psf_flux, psf_flux_err, flags) AS no
      FROM vrows WHERE band IS NOT NULL AND psf_flux > 0 AND psf_flux_err > 0 AND psf_flux / psf_flux_err >= 5),
p AS (SELECT object_id, band, CAST(abs(a.night - b.night) AS INTEGER) AS lag_nights, count(*) AS pairs,
             avg((a.mag - b.mag) ^ 2) AS sq_diff, avg(a.mag_err ^ 2 + b.mag_err ^ 2) AS sq_err
      FROM m a JOIN m b USING (object_id, band) WHERE a.no < b.no GROUP BY ALL),
k AS (SELECT object_id, upper(trim(spec_class)) AS spec_class, count(*) AS n FROM object_truth GROUP BY ALL),
c AS (SELECT object_id, arg_min(spec_class, (-n, spec_class)) AS spec_class FROM k GROUP BY object_id)
SELECT coalesce(spec_class, 'UNLABELED') AS spec_class, band, lag_nights, count(*) AS n_objects, sum(pairs) AS n_pairs,
       avg(sq_diff) AS mean_sq_diff, avg(sq_err) AS mean_sq_err
FROM p LEFT JOIN c USING (object_id) GROUP BY ALL"""
