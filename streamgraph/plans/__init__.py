"""Named jobs. Each ``name(spark, data_dir)`` returns the job's result as a
DataFrame, reading the input tables from ``data_dir``; the reference SQL for
a job, where its result can be stated in SQL, sits beside it as ``<name>.sql``."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The SQL stating what job ``name`` returns, or None if it has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()
