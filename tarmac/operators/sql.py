"""Ad hoc SQL over flights, with bound parameters.

Flights (all of them, or one airport's) can be exposed as a temporary view and
queried in Spark SQL. Values are passed as named parameters, never pasted
into the text, so an airport code cannot change the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Flights of one airport, the origin bound as :origin.
FLIGHTS_FROM_ORIGIN_SQL = "SELECT * FROM {view} WHERE origin = :origin"
# Flights and mean delay per origin.
ORIGIN_DELAY_SQL = ("SELECT origin, count(*) AS n_flights, avg(dep_delay) AS avg_delay "
                    "FROM {view} GROUP BY origin")
# Late departures of one airport by carrier and month, the origin bound as :origin.
CARRIER_MONTH_SQL = ("SELECT carrier, month, avg(dep_delay) AS avg_delay FROM {view} "
                     "WHERE origin = :origin AND dep_delay > :threshold GROUP BY carrier, month")
# Flights and mean delay per directed route and month.
ROUTE_MONTH_SQL = ("SELECT origin, dest, month, count(*) AS traffic, avg(dep_delay) AS avg_delay "
                   "FROM {view} GROUP BY origin, dest, month")


def sql_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session's temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def run_sql(spark: SparkSession, text: str, view: str = "flights", **params) -> DataFrame:
    """Run ``text`` (with ``{view}`` naming the view) binding ``params`` by name."""
    return spark.sql(text.format(view=view), args=params or None)
