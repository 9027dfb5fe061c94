"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark's own SQL functions,
so it runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits, with surrounding white space.
STRICT_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Finite decimal text: digits with an optional point and exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A flight is late when it leaves more than this many minutes after schedule.
DELAY_THRESHOLD_MINUTES = 15

# Sphere radius in metres used by the map projection.
EARTH_RADIUS_M = 6370997.0
# Lower-left corner of the delay maps: 22 degrees north, 130 degrees west.
MAP_CORNER = (22.0, -130.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """Integer text to ``int``; decimals, ``NA`` and out-of-range values give null."""
    t = _col(text)
    return F.when(t.rlike(STRICT_INT_PATTERN), F.trim(t).try_cast("int"))


def truncating_int(text: Column | str) -> Column:
    """Finite decimal text to ``int``, cut toward zero (``-3.9`` gives -3).

    Text that is not a finite decimal, or whose value does not fit 32 bits,
    gives null.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), F.trim(t).try_cast("double").try_cast("int"))


def decimal_double(text: Column | str) -> Column:
    """Finite decimal text to ``double``; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), F.trim(t).try_cast("double"))


def is_delayed(dep_delay: Column | str = "dep_delay",
               threshold: int = DELAY_THRESHOLD_MINUTES) -> Column:
    """True when the departure delay exceeds ``threshold`` minutes (15 is on time)."""
    return _col(dep_delay) > F.lit(threshold)


def scheduled_hour(crs_dep_time: Column | str = "crs_dep_time") -> Column:
    """Hour of an hhmm scheduled time: 5 gives 0, 959 gives 9, 2400 gives 24.

    This equals the first two digits of the time zero-padded to four digits,
    which is only defined for 0-9999; other values give null.
    """
    t = _col(crs_dep_time)
    return F.when(t.between(0, 9999), F.floor(t / 100)).cast("int")


def sigmoid(x: Column | str) -> Column:
    """Logistic function 1 / (1 + e^-x)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(x)))


def score_bucket(score: Column | str, bands: int) -> Column:
    """Colour band ``floor(score * bands)``; a score of exactly 1.0 gives ``bands``."""
    return F.floor(_col(score) * F.lit(float(bands))).cast("int")


def _mercator_m(lat_degrees: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_degrees) / 2))


def mercator_x(lng: Column | str, corner_lng: float = MAP_CORNER[1],
               radius: float = EARTH_RADIUS_M) -> Column:
    """Planar x in metres of a longitude on a spherical Mercator map."""
    return F.lit(radius) * F.radians(_col(lng) - F.lit(corner_lng))


def mercator_y(lat: Column | str, corner_lat: float = MAP_CORNER[0],
               radius: float = EARTH_RADIUS_M) -> Column:
    """Planar y in metres of a latitude on a spherical Mercator map."""
    m0 = math.log(math.tan(math.pi / 4 + math.radians(corner_lat) / 2))
    return F.lit(radius) * (_mercator_m(_col(lat)) - F.lit(m0))


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Repeatable bucket of a row key, independent of partitioning.

    The bucket is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
    unsigned integer, modulo ``buckets``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, or 0.0 when ``whole`` is zero or null."""
    return F.coalesce(F.try_divide(_col(part) * F.lit(100.0), _col(whole)), F.lit(0.0))
