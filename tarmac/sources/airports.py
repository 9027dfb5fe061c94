"""The airport directory: quoted CSV lines to typed airports.

Each line holds an integer airport id, then quoted name, city, country, IATA
and ICAO codes, then latitude, longitude, altitude, UTC offset, quoted DST rule
and quoted time-zone name; later editions append two more quoted fields,
which are ignored. A doubled quote inside a quoted field is one quote, an
unquoted ``\\N`` is null, and names may contain commas and non-ASCII letters.

Fields are cut out with one regular expression per line, so parsing stays in
the JVM. A line is an airport when it is not blank, every quote is closed and
it has at least 12 fields. Repeated IATA codes are kept: the directory is
never de-duplicated, and joins on the code multiply accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import decimal_double, strict_int
from tarmac.sources.tables import number_lines

# One CSV field: a quoted field with doubled inner quotes, or unquoted text, in
# which a quote is an ordinary character unless it comes first.
_FIELD = r'(?:"(?:[^"]|"")*+"|(?!")[^,]*+)'
# A whole line of at least twelve such fields whose quotes are all closed.
WELL_FORMED_PATTERN = rf'^(?=[^"]*+(?:"[^"]*+"[^"]*+)*+$){_FIELD}(?:,{_FIELD}){{11,}}+$'
# Each field with the comma before it; the line is given one in front.
FIELD_PATTERN = rf",({_FIELD})"
NULL_TOKEN = "\\N"

# Declared columns of the first twelve fields, in file order.
AIRPORT_FIELDS = [("airport_id", "int"), ("name", "string"), ("city", "string"),
                  ("country", "string"), ("iata", "string"), ("icao", "string"),
                  ("lat", "double"), ("lng", "double"), ("alt", "int"),
                  ("utc_offset", "double"), ("dst", "string"), ("tz", "string")]
AIRPORT_COLUMNS = ["line_no"] + [name for name, _ in AIRPORT_FIELDS]


def scan_airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an airport directory file as ``(line_no, value)`` rows, numbered from 1."""
    return number_lines(spark.read.text(path))


def _unquote(token):
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), '""', '"')
    return (F.when(token == F.lit(NULL_TOKEN), F.lit(None).cast("string"))
            .when(token.startswith('"'), inner)
            .otherwise(token))


def parse_airport_lines(lines: DataFrame, header: bool = False) -> DataFrame:
    """Typed airports from ``(line_no, value)`` rows of the directory.

    With ``header=True`` line 1 is dropped as well, as a CSV reader told that
    the file has a header would do. Numeric fields that do not parse are null.
    """
    value = F.col("value")
    # The pattern also requires twelve fields, so the filter pushed to the
    # scan needs no field extraction of its own.
    usable = (~value.rlike(r"^\s*$")) & value.rlike(WELL_FORMED_PATTERN)
    if header:
        usable = usable & (F.col("line_no") != 1)
    tokens = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(FIELD_PATTERN), 1)
    rows = lines.where(usable).select("line_no", F.transform(tokens, _unquote).alias("_f"))
    typed = []
    for pos, (name, kind) in enumerate(AIRPORT_FIELDS):
        raw = F.get(F.col("_f"), pos)
        if kind == "int":
            typed.append(strict_int(raw).alias(name))
        elif kind == "double":
            typed.append(decimal_double(raw).alias(name))
        else:
            typed.append(raw.alias(name))
    return rows.select(F.col("line_no").cast("bigint").alias("line_no"), *typed)


def read_airport_file(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read and type an airport directory file."""
    return parse_airport_lines(scan_airport_lines(spark, path), header=header)
