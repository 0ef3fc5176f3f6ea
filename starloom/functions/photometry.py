"""Photometric conversions as column expressions (fluxes in nJy)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# AB magnitude of a flux of 1 nJy: 31.4 = -2.5 log10(1e-9 Jy / 3631 Jy).
AB_ZERO_POINT_NJY = 31.4
# 2.5 / ln(10): converts a relative flux error into a magnitude error.
MAG_ERR_FACTOR = 2.5 / math.log(10.0)


def magnitude(flux: Column, zero_point: Column | float = AB_ZERO_POINT_NJY) -> Column:
    """zero_point - 2.5 log10(flux); NULL when the flux is not positive."""
    zp = zero_point if isinstance(zero_point, Column) else F.lit(zero_point)
    return F.when(flux > 0, zp - F.lit(2.5) * F.log10(flux))


def magnitude_error(flux: Column, flux_err: Column) -> Column:
    return F.lit(MAG_ERR_FACTOR) * flux_err / flux


def colour(flux_a: Column, flux_b: Column) -> Column:
    """-2.5 log10(flux_a / flux_b); NULL when either flux is NULL or not positive."""
    return F.when((flux_a > 0) & (flux_b > 0), F.lit(-2.5) * F.log10(flux_a / flux_b))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column, shift_hours: int = 0) -> Column:
    """UTC calendar date of a timestamp shifted by `shift_hours`, whatever the session time zone."""
    micros = F.unix_micros(ts) + F.lit(shift_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def night_of(ts: Column) -> Column:
    """Observing night: the UTC date of the time minus 12 hours, so one night's exposures share it."""
    return utc_date(ts, -12)


def normal_band(band: Column) -> Column:
    return F.lower(F.trim(band))
