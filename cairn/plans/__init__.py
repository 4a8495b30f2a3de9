"""Domain jobs.  Each public job takes ``(spark, base_dir)``, reads the raw
tables it needs from the landing folder ``base_dir`` and returns a DataFrame;
writing is left to the caller (``cairn.plans.warehouse`` writes a full build).
"""

from __future__ import annotations

import os


def sql_statement(name: str) -> str:
    """DuckDB statement that states what the job of the same name returns.

    The statements read the raw tables as views named after them; the test
    suite runs both and compares the results.
    """
    path = os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def sql_statement_names() -> list[str]:
    folder = os.path.join(os.path.dirname(__file__), "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
