"""DuckDB SQL that states what a job returns, kept beside the jobs as ``.sql`` files.

``gensight/plans/sql/<query>.sql`` and ``gensight/streaming/sql/<query>.sql``
are written over views named like the landed tables (``telemetry``,
``device_feed``, ``gensets``, ...). The tests run each against DuckDB and
compare it with the Spark job. ``@name@`` in one of them stands for the text of
another, so a query can be stated over the rows of a job that it builds on.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIRS = (Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql")


def available() -> list[str]:
    names = []
    for d in _DIRS:
        names.extend(p.stem for p in d.glob("*.sql"))
    return sorted(names)


def load(name: str) -> str:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return re.sub("@([a-z_]+)@", lambda other: load(other[1]), p.read_text(encoding="utf-8"))
    raise KeyError(name)


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in available()}
