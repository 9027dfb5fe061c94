"""Named jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame. Many jobs
have a DuckDB SQL statement in ``sql/`` that states the same result over the
same tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
