"""Lunar phase as native column expressions.

Two phases are used. The *mean* phase counts days from a reference new moon
modulo the mean synodic month; features fall back to it when a history has no
moon column. The *astronomical* phase fills empty stored cells; it uses the
leading periodic terms for the Moon's phase angle from Meeus, *Astronomical
Algorithms* (chapters 47-48), evaluated at 00:00 UTC of the date, which is
accurate to well under a hundredth of a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean synodic month in days, and the reference new moon it counts from.
SYNODIC_MONTH = 29.53058867
REFERENCE_NEW_MOON = "2000-01-06"

# Julian day of 2000-01-01 12:00 TT (epoch J2000) and of 1970-01-01 00:00 UTC.
_J2000 = 2451545.0
_UNIX_EPOCH_JD = 2440587.5


def mean_phase(date: Column) -> Column:
    """Fraction of the mean synodic month elapsed since the reference new moon,
    in [0, 1), also for dates before it."""
    days = F.datediff(date, F.lit(REFERENCE_NEW_MOON).cast("date")).cast("double")
    return F.pmod(days, F.lit(SYNODIC_MONTH)) / F.lit(SYNODIC_MONTH)


def astronomical_phase(date: Column) -> Column:
    """Fraction of the synodic cycle elapsed since the last new moon at
    00:00 UTC of ``date``, in [0, 1)."""
    jd = F.datediff(date, F.lit("1970-01-01").cast("date")).cast("double") + F.lit(_UNIX_EPOCH_JD)
    t = (jd - F.lit(_J2000)) / F.lit(36525.0)
    rad = F.lit(math.pi / 180.0)
    # Mean elongation D, Sun's mean anomaly M and Moon's mean anomaly N, degrees.
    d = F.lit(297.8501921) + F.lit(445267.1114034) * t
    m = F.lit(357.5291092) + F.lit(35999.0502909) * t
    n = F.lit(134.9633964) + F.lit(477198.8675055) * t
    # Phase angle as elongation corrected by the largest periodic terms.
    elongation = (d
                  + F.lit(6.289) * F.sin(n * rad)
                  - F.lit(2.100) * F.sin(m * rad)
                  + F.lit(1.274) * F.sin((F.lit(2.0) * d - n) * rad)
                  + F.lit(0.658) * F.sin(F.lit(2.0) * d * rad)
                  + F.lit(0.214) * F.sin(F.lit(2.0) * n * rad)
                  + F.lit(0.110) * F.sin(d * rad))
    return F.pmod(elongation, F.lit(360.0)) / F.lit(360.0)
