"""Landed on-time records: flights already in typed columns.

Landed records repeat: an exact re-delivery repeats a row under the same
``record_id``, and a correction repeats a flight under a new ``record_id`` with
a later ``loaded_at``. The delay analyses count every landed row, as the raw
file analyses count every line; ``tarmac.operators.versions`` removes copies
and applies corrections when a clean table is wanted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.flight_text import FLIGHT_COLUMNS

# Columns that identify one scheduled flight across re-deliveries and corrections.
FLIGHT_KEY = ["year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest",
              "crs_dep_time"]


def is_valid_flight() -> Column:
    """True when all thirteen flight fields of a row are present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FLIGHT_COLUMNS])


def valid_flights(records: DataFrame) -> DataFrame:
    """Rows whose thirteen flight fields are all present.

    Cancelled and diverted flights have no departure or arrival times and
    drop out, as they do when the raw file is parsed. The null checks are
    pushed down to the Parquet scan.
    """
    return records.where(is_valid_flight())
