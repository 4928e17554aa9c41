"""DuckDB reference SQL for jobs whose result SQL can state exactly.

Each file in ``sql/`` is named after the job it checks and reads the landed
tables as views of the same names. Tests compare the Spark job with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
