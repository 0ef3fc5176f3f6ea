"""Sky geometry as column expressions (degrees in, degrees or arcseconds out)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_PER_DEG = 3600.0


def wrap_ra(ra: Column) -> Column:
    """Right ascension modulo 360, in [0, 360)."""
    return F.pmod(ra, F.lit(360.0))


def separation_deg(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle angle between two positions on the unit sphere, in degrees.

    Uses the atan2 (Vincenty) form, accurate for tiny and for large separations alike.
    """
    a1, d1, a2, d2 = (F.radians(c) for c in (ra1, dec1, ra2, dec2))
    da = a2 - a1
    x = F.cos(d2) * F.sin(da)
    y = F.cos(d1) * F.sin(d2) - F.sin(d1) * F.cos(d2) * F.cos(da)
    z = F.sin(d1) * F.sin(d2) + F.cos(d1) * F.cos(d2) * F.cos(da)
    return F.degrees(F.atan2(F.sqrt(x * x + y * y), z))


def separation_arcsec(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    return separation_deg(ra1, dec1, ra2, dec2) * F.lit(ARCSEC_PER_DEG)
