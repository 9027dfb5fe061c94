"""Raw on-time flight files: lines to typed flights.

A monthly on-time file is comma-separated text with a header line and 29
fields per record. Nothing is quoted, so a line is split at every comma and
fields are addressed by position. Thirteen positions are used:

========  ==========================  ============
position  column                      conversion
========  ==========================  ============
0-3       year, month, day_of_month,  strict integer
          day_of_week
4         dep_time                    truncating decimal
5         crs_dep_time                strict integer
6         arr_time                    truncating decimal
7         crs_arr_time                strict integer
8         carrier                     verbatim text
15        dep_delay                   truncating decimal
16, 17    origin, dest                verbatim text
18        distance                    truncating decimal
========  ==========================  ============

A line is a flight only when it has at least 19 fields and all ten numeric
positions convert, so cancelled and diverted flights (``NA`` times) drop out.
All parsing is built-in column expressions; there is no Python per row.

Lines are rows ``(line_id, source_file, value)``. ``line_id`` orders lines
within and across files; the header is the value of the smallest ``line_id``
and every line equal to it, byte for byte, is a header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    DECIMAL_PATTERN,
    STRICT_INT_PATTERN,
    is_delayed,
    scheduled_hour,
    strict_int,
    truncating_int,
)

# Positions and names of the strict integer fields.
STRICT_FIELDS = {0: "year", 1: "month", 2: "day_of_month", 3: "day_of_week",
                 5: "crs_dep_time", 7: "crs_arr_time"}
# Positions and names of the decimal fields that are cut toward zero.
TRUNCATING_FIELDS = {4: "dep_time", 6: "arr_time", 15: "dep_delay", 18: "distance"}
# Positions and names of the text fields kept as they are.
VERBATIM_FIELDS = {8: "carrier", 16: "origin", 17: "dest"}
# The fewest fields a flight line may have (positions 0-18).
MIN_FIELDS = 19

# Typed flight columns in file order.
FLIGHT_COLUMNS = ["year", "month", "day_of_month", "day_of_week", "dep_time",
                  "crs_dep_time", "arr_time", "crs_arr_time", "carrier",
                  "dep_delay", "origin", "dest", "distance"]
NUMERIC_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in VERBATIM_FIELDS.values()]
INGESTED_COLUMNS = ["line_id", *FLIGHT_COLUMNS, "dep_delayed", "hour"]

_POSITION = {name: pos for fields in (STRICT_FIELDS, TRUNCATING_FIELDS, VERBATIM_FIELDS)
             for pos, name in fields.items()}


def _line_pattern() -> str:
    """One anchored pattern for a line whose first 19 fields have a flight's form.

    Strict positions hold integer text, truncating positions decimal text,
    all others anything but a comma; more fields may follow. A line matching
    it still fails when a number does not fit 32 bits.
    """
    strict = STRICT_INT_PATTERN[1:-1]
    decimal = DECIMAL_PATTERN[1:-1]
    fields = []
    for pos in range(MIN_FIELDS):
        if pos in STRICT_FIELDS:
            fields.append(f"(?:{strict})")
        elif pos in TRUNCATING_FIELDS:
            fields.append(f"(?:{decimal})")
        else:
            fields.append("[^,]*")
    return "(?s)^" + ",".join(fields) + "(?:,.*)?$"


FLIGHT_LINE_PATTERN = _line_pattern()


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw on-time text files (plain or compressed, e.g. ``.bz2``) as lines.

    ``line_id`` increases within every file, and the first line of a file
    has the smallest id of that file; ids are unique but not contiguous.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_name").alias("source_file"),
                    "value"))


def archive_header(spark: SparkSession, path: str) -> str | None:
    """The first line of the first file by name (None when there is no file).

    Splits of a read are numbered by size, so the smallest ``line_id`` of several
    files may belong to any of them. Only the named file's first split is read.
    """
    text = spark.read.text(path)
    files = text.inputFiles()
    if not files:
        return None
    name, file = min((f.rsplit("/", 1)[-1], f) for f in files)
    # The file's name prunes the files to read; names can repeat between folders.
    first = text.where((F.col("_metadata.file_name") == F.lit(name)) & (F.input_file_name() == F.lit(file))
                       & (F.col("_metadata.file_block_start") == 0)).first()
    return None if first is None else first["value"]


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the value split at every comma, empty fields kept."""
    return lines.withColumn("fields", F.split(F.col("value"), ",", -1))


def header_line(lines: DataFrame) -> str | None:
    """The value of the line with the smallest ``line_id`` (None when empty).

    Two small jobs: the minimum id reads only the id column, and the lookup of
    that one id is pushed down to the scan.
    """
    first_id = lines.agg(F.min("line_id")).first()[0]
    if first_id is None:
        return None
    return lines.where(F.col("line_id") == F.lit(first_id)).select("value").first()[0]


def _is_header(header: str | None) -> Column:
    if header is None:
        return F.lit(False)
    return F.col("value").eqNullSafe(F.lit(header))


def drop_header(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Remove every line equal to the header, byte for byte, wherever it occurs.

    Lower-case or byte-order-marked copies, blank lines and repeated data
    lines differ from the header and are kept.
    """
    if header is None:
        header = header_line(lines)
    return lines.where(~_is_header(header))


def _typed_fields(fields: Column) -> list[Column]:
    typed = []
    for name in FLIGHT_COLUMNS:
        raw = F.get(fields, _POSITION[name])
        if name in STRICT_FIELDS.values():
            typed.append(strict_int(raw).alias(name))
        elif name in TRUNCATING_FIELDS.values():
            typed.append(truncating_int(raw).alias(name))
        else:
            typed.append(raw.alias(name))
    return typed


def parse_flight_fields(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Type the thirteen used fields of every non-header line.

    A missing or unconvertible field is null; ``all_ok`` says whether the line
    has at least 19 fields and all ten numeric fields converted.
    """
    body = drop_header(lines, header)
    parsed = body.select("line_id", F.split(F.col("value"), ",", -1).alias("_fields"))
    parsed = parsed.select("line_id", F.size("_fields").alias("_n"),
                           *_typed_fields(F.col("_fields")))
    ok = F.col("_n") >= MIN_FIELDS
    for name in NUMERIC_COLUMNS:
        ok = ok & F.col(name).isNotNull()
    return parsed.select("line_id", *FLIGHT_COLUMNS, ok.alias("all_ok"))


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep the lines that parsed completely, without the ``all_ok`` flag."""
    return parsed.where("all_ok").select("line_id", *FLIGHT_COLUMNS)


def add_flight_labels(flights: DataFrame) -> DataFrame:
    """Add ``dep_delayed`` (more than 15 minutes late) and the scheduled ``hour``."""
    return flights.select(*flights.columns,
                          is_delayed("dep_delay").alias("dep_delayed"),
                          scheduled_hour("crs_dep_time").alias("hour"))


def ingest_flights(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Raw lines to typed flights with ``dep_delayed`` and ``hour``.

    Header lines and malformed lines are dropped; repeated lines stay, each
    under its own ``line_id``. The result equals ``drop_malformed`` of
    ``parse_flight_fields`` plus the two derived columns, computed more
    cheaply: one pattern checks the form of the whole line, so the fields are
    typed with plain casts, and the filter that the optimizer places at the
    scan holds no per-field patterns.
    """
    body = drop_header(lines, header).where(F.col("value").rlike(FLIGHT_LINE_PATTERN))
    fields = body.select("line_id", F.split(F.col("value"), ",", -1).alias("_f"))
    typed = []
    for name in FLIGHT_COLUMNS:
        raw = F.get(F.col("_f"), _POSITION[name])
        if name in STRICT_FIELDS.values():
            typed.append(F.trim(raw).try_cast("int").alias(name))
        elif name in TRUNCATING_FIELDS.values():
            typed.append(F.trim(raw).try_cast("double").try_cast("int").alias(name))
        else:
            typed.append(raw.alias(name))
    flights = fields.select("line_id", *typed)
    in_range = F.lit(True)
    for name in NUMERIC_COLUMNS:
        in_range = in_range & F.col(name).isNotNull()
    return add_flight_labels(flights.where(in_range))


def reject_reasons(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Add ``reason``: why ingest keeps or drops each line.

    The first that applies of 'header', 'short' (fewer than 19 fields),
    'bad_strict', 'bad_decimal', else 'kept'. Each line is split once and
    its fields typed in a projection; the reason then reads the typed values.
    """
    if header is None:
        header = header_line(lines)
    split = lines.withColumn("_fields", F.split(F.col("value"), ",", -1))
    typed = split.select(*lines.columns, F.size("_fields").alias("_n"),
                         *_typed_fields(F.col("_fields")))
    strict_bad = F.lit(False)
    for name in STRICT_FIELDS.values():
        strict_bad = strict_bad | F.col(name).isNull()
    decimal_bad = F.lit(False)
    for name in TRUNCATING_FIELDS.values():
        decimal_bad = decimal_bad | F.col(name).isNull()
    reason = (F.when(_is_header(header), "header")
              .when(F.col("_n") < MIN_FIELDS, "short")
              .when(strict_bad, "bad_strict")
              .when(decimal_bad, "bad_decimal")
              .otherwise("kept"))
    return typed.select(*lines.columns, reason.alias("reason"))


def reject_summary(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Lines and distinct source files per ingest reason."""
    return (reject_reasons(lines, header)
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("source_file").alias("n_files")))


def profile_lines(lines: DataFrame) -> DataFrame:
    """One-row profile of a raw flight file.

    ``n_lines`` counts all lines, ``n_header_lines`` those equal to the header,
    ``n_records`` the rest; ``header_fields`` are the header's fields and
    ``first_record`` the fields of the line with the second smallest id.
    """
    ids = lines.agg(F.min("line_id").alias("first")).first()["first"]
    header = second = None
    if ids is not None:
        header = lines.where(F.col("line_id") == F.lit(ids)).select("value").first()[0]
        second_id = lines.where(F.col("line_id") > F.lit(ids)).agg(F.min("line_id")).first()[0]
        if second_id is not None:
            second = (lines.where(F.col("line_id") == F.lit(second_id))
                      .select("value").first()[0])
    header_fields = F.split(F.lit(header), ",", -1) if header is not None \
        else F.lit(None).cast("array<string>")
    first_record = F.split(F.lit(second), ",", -1) if second is not None \
        else F.lit(None).cast("array<string>")
    counts = lines.agg(F.count(F.lit(1)).alias("n_lines"),
                       F.count_if(_is_header(header)).alias("n_header_lines"))
    return counts.select(
        "n_lines", "n_header_lines",
        (F.col("n_lines") - F.col("n_header_lines")).alias("n_records"),
        header_fields.alias("header_fields"),
        first_record.alias("first_record"),
        F.size(first_record).alias("first_record_fields") if second is not None
        else F.lit(None).cast("int").alias("first_record_fields"),
    )
