"""Traffic measures and the congestion rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A road-hour is congested when its mean speed is strictly below this, in km/h.
CONGESTION_THRESHOLD_KMH = 20.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def congestion_index(vehicles: Column | str, mean_speed: Column | str) -> Column:
    """Vehicles divided by (mean speed + 1).

    Null when either input is null or the divisor is zero; NaN propagates.
    """
    return F.try_divide(_col(vehicles).cast("double"), _col(mean_speed) + F.lit(1.0))


def is_congested(mean_speed: Column | str, threshold: float = CONGESTION_THRESHOLD_KMH) -> Column:
    """Strictly below the threshold; null and NaN are never congested."""
    s = _col(mean_speed)
    return F.coalesce((s < F.lit(threshold)) & ~F.isnan(s), F.lit(False))


def is_usable_speed(speed: Column | str) -> Column:
    """A speed that is neither null nor NaN."""
    s = _col(speed)
    return s.isNotNull() & ~F.isnan(s)
