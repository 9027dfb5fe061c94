"""Column expressions: parsing guards, delay label, hour, scores and projection."""

from tarmac.functions.columns import (
    DECIMAL_PATTERN,
    DELAY_THRESHOLD_MINUTES,
    EARTH_RADIUS_M,
    MAP_CORNER,
    STRICT_INT_PATTERN,
    decimal_double,
    is_delayed,
    mercator_x,
    mercator_y,
    percentage,
    scheduled_hour,
    score_bucket,
    sigmoid,
    split_bucket,
    strict_int,
    truncating_int,
)

__all__ = [
    "DECIMAL_PATTERN",
    "DELAY_THRESHOLD_MINUTES",
    "EARTH_RADIUS_M",
    "MAP_CORNER",
    "STRICT_INT_PATTERN",
    "decimal_double",
    "is_delayed",
    "mercator_x",
    "mercator_y",
    "percentage",
    "scheduled_hour",
    "score_bucket",
    "sigmoid",
    "split_bucket",
    "strict_int",
    "truncating_int",
]
