"""Derived event attributes: depth and magnitude tiers, seismic energy, number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depth tiers: upper-inclusive bands in km and their labels.
DEPTH_TIERS = [
    (0, "1. 0 or less km"),
    (5, "2. 1-5 km"),
    (10, "3. 6-10 km"),
    (25, "4. 11-25 km"),
    (50, "5. 26-50 km"),
    (100, "6. 51-100 km"),
    (250, "7. 101-250 km"),
    (600, "8. 251-600 km"),
]
DEPTH_TIER_DEEPEST = "9. 601+ km"

# Magnitude tiers: lower-inclusive whole-magnitude bands '0 mag' .. '8 mag';
# magnitude 9 and above, and unknown magnitudes, are 'Unknown'.
MAG_TIER_TOP = 9
MAG_TIER_UNKNOWN = "Unknown"


def depth_tier(depth: Column) -> Column:
    """Upper-inclusive depth band label; null depth gives null."""
    expr = None
    for upper, label in DEPTH_TIERS:
        cond = depth <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(depth > DEPTH_TIERS[-1][0], DEPTH_TIER_DEEPEST)


def mag_tier(mag: Column) -> Column:
    """Lower-inclusive magnitude band label: '0 mag' below 1, 'k mag' for k <= mag < k+1."""
    expr = F.when(mag < 1.0, "0 mag")
    for k in range(1, MAG_TIER_TOP):
        expr = expr.when((mag >= float(k)) & (mag < float(k + 1)), f"{k} mag")
    return expr.otherwise(MAG_TIER_UNKNOWN)


def seismic_energy(mag: Column) -> Column:
    """Radiated energy in joules from magnitude: 10^(4.8 + 1.5 M)."""
    return F.pow(F.lit(10.0), F.lit(4.8) + F.lit(1.5) * mag)


def numeric15(x: Column) -> Column:
    """A double as DECIMAL(25,15) holding its 15 significant digits."""
    return F.format_string("%.14e", x).try_cast("decimal(25,15)")


def display_round(x: Column, places: int) -> Column:
    """Round half away from zero for display; applied last, to aggregates."""
    return F.round(x, places)
