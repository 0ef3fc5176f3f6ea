"""Sky-cell equi-joins for "all pairs within r" and "nearest within r" on the sphere.

The sphere is cut into declination zones of height h and each zone into right-ascension
cells about h wide (fewer cells towards the poles). A reference object lives in exactly
one home cell; a probe object is exploded into the distinct cells its search circle of
radius r overlaps. Joining on (zone, cell) therefore meets every pair closer than r
exactly once, and the exact great-circle distance then filters the candidates. All
cell arithmetic is built-in column expressions, so the explode runs inside the scan
stage and only (cell, id, position) rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.sky import separation_deg


def default_cell_deg(radius_deg: float) -> float:
    """Cells of at least twice the radius and at least one arcminute: a probe touches at
    most a few cells, and cells stay coarse enough to hold several objects."""
    return max(2.0 * radius_deg, 1.0 / 60.0)


def _n_zones(h: float) -> int:
    return int(180.0 // h) + 1


def _zone(dec: Column, h: float) -> Column:
    return F.least(F.floor((dec + F.lit(90.0)) / F.lit(h)), F.lit(_n_zones(h) - 1)).cast("int")


def _cells_in_zone(z: Column, h: float) -> Column:
    """Number of right-ascension cells in zone z: about 360 cos(|dec|min) / h, at least 1."""
    lo = z * F.lit(h) - F.lit(90.0)
    hi = lo + F.lit(h)
    dmin = F.when((lo <= 0) & (hi >= 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) * F.cos(F.radians(dmin)) / F.lit(h))).cast("int")


def home_cell(df: DataFrame, ra: str, dec: str, h: float) -> DataFrame:
    z = _zone(F.col(dec), h)
    n = _cells_in_zone(z, h)
    cell = F.least(F.floor(F.pmod(F.col(ra), F.lit(360.0)) * n / F.lit(360.0)), n - 1).cast("int")
    return df.withColumn("_zone", z).withColumn("_cell", cell)


def covering_cells(df: DataFrame, ra: str, dec: str, h: float, radius_deg: float) -> DataFrame:
    """One row per (probe, cell) for the distinct cells its search circle overlaps."""
    r = F.lit(radius_deg)
    d = F.col(dec)
    a = F.pmod(F.col(ra), F.lit(360.0))
    zlo = F.greatest(_zone(d - r, h), F.lit(0))
    zhi = F.least(_zone(d + r, h), F.lit(_n_zones(h) - 1))
    # Largest right-ascension offset reached by the circle; the whole zone near a pole.
    reach = F.when(
        F.abs(d) + r < F.lit(89.999),
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(r)) / F.cos(F.radians(d))))),
    ).otherwise(F.lit(180.0))

    def cells(z):
        n = _cells_in_zone(z, h)
        lo = F.floor((a - reach) * n / F.lit(360.0)).cast("int")
        hi = F.least(F.floor((a + reach) * n / F.lit(360.0)).cast("int"), lo + n - 1)
        return F.transform(F.sequence(lo, hi), lambda c: F.struct(z.alias("zone"), F.pmod(c, n).alias("cell")))

    cover = F.array_distinct(F.flatten(F.transform(F.sequence(zlo, zhi), cells)))
    return df.withColumn("_c", F.explode(cover)).withColumn("_zone", F.col("_c")["zone"]).withColumn(
        "_cell", F.col("_c")["cell"]
    ).drop("_c")


def pairs_within(
    probe: DataFrame,
    ref: DataFrame,
    radius_deg: float,
    probe_cols: tuple[str, str, str] = ("id", "ra", "dec"),
    ref_cols: tuple[str, str, str] = ("id", "ra", "dec"),
    cell_deg: float | None = None,
) -> DataFrame:
    """All (probe, ref) pairs with great-circle separation at most `radius_deg`.

    Returns probe_id, ref_id and sep_deg. Column triples name (id, ra, dec) on each side."""
    h = cell_deg or default_cell_deg(radius_deg)
    pid, pra, pdec = probe_cols
    rid, rra, rdec = ref_cols
    p = covering_cells(
        probe.select(F.col(pid).alias("probe_id"), F.col(pra).alias("p_ra"), F.col(pdec).alias("p_dec")),
        "p_ra", "p_dec", h, radius_deg,
    )
    r = home_cell(ref.select(F.col(rid).alias("ref_id"), F.col(rra).alias("r_ra"), F.col(rdec).alias("r_dec")), "r_ra", "r_dec", h)
    joined = p.join(r, ["_zone", "_cell"])
    sep = separation_deg(F.col("p_ra"), F.col("p_dec"), F.col("r_ra"), F.col("r_dec"))
    return joined.select("probe_id", "ref_id", sep.alias("sep_deg")).where(F.col("sep_deg") <= F.lit(radius_deg))
