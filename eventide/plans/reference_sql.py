"""SQL statements of what some queries return, kept beside their code.

Each ``<query>.sql`` file in this folder states a query's result in plain
SQL over the landed tables (registered under their own names). They are
written for an embedded analytical database and serve as independent checks
of the Spark jobs; the jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
